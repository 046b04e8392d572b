"""Sales cleaning, demand modelling and forecasting for a wholesaler, as Spark jobs."""

__version__ = "0.1.0"
