"""Loaders for the inputs that several queries derive from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from abasto.models.ensemble import Ensemble, load_ensemble
from abasto.operators.evaluation import get_valid_predictions
from abasto.operators.features import build_training_features
from abasto.operators.orders import build_history_tail, build_order_history
from abasto.operators.panel import build_panel
from abasto.sources.requests import decode_requests, explode_request_products
from abasto.sources.tables import read_order_tables, read_table, get_table_path


def load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales export lines, with their fields as strings."""
    return read_table(spark, data_dir, "raw_sales")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed sales history."""
    return read_table(spark, data_dir, "sales_history")


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demand panel from the sales history."""
    return build_panel(sales(spark, data_dir))


def load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the train and holdout splits of the sales history."""
    return build_training_features(load_panel(spark, data_dir))


def load_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order lines with their order date and product name."""
    return build_order_history(read_order_tables(spark, data_dir))


def load_history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the recent order history needed for forecasting."""
    return build_history_tail(read_order_tables(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all forecast requests, including duplicate deliveries."""
    return read_table(spark, data_dir, "forecast_requests")


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product entry in each accepted request."""
    return explode_request_products(decode_requests(requests(spark, data_dir)))


def load_stored_model(spark: SparkSession, data_dir: str) -> Ensemble:
    """Load the model used by the forecast service."""
    return load_ensemble(spark, get_table_path(data_dir, "model_trees"))


def load_logged_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdout predictions logged by past runs, with their errors."""
    return get_valid_predictions(read_table(spark, data_dir, "past_predictions"))
