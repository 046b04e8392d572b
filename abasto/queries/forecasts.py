"""Queries that parse forecast requests and apply the stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_diff, lit, to_date

from abasto.models.ensemble import summarize_feature_usage, read_trees
from abasto.operators import evaluation, forecasting
from abasto.operators.features import build_training_features
from abasto.operators.orders import get_recent_quantities
from abasto.operators.panel import build_panel_tail
from abasto.operators.sales import HOLDOUT_DAYS, summarize_products
from abasto.plans import forecasting as jobs
from abasto.plans.incremental import CURRENT_FORECASTS, upsert_forecasts
from abasto.queries import inputs
from abasto.session import checkpoint, make_unique_path
from abasto.sources.requests import audit_requests
from abasto.sources.stored_tables import StoredTables
from abasto.sources.tables import read_order_tables, get_table_path


def parse_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse requests into one typed row per requested product and quarantine invalid requests."""
    requests_df = inputs.requests(spark, data_dir)
    return jobs.screen_requests(requests_df, make_unique_path(spark, "requests")).drop(
        "received_at"
    )


def request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's validity, rejection reason and delivery count."""
    return audit_requests(inputs.requests(spark, data_dir))


def stored_model_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored model's input features and their usage across its trees."""
    return summarize_feature_usage(
        read_trees(spark, get_table_path(data_dir, "model_trees"))
    )


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest holdout with the stored model and return the predictions and errors."""
    model = inputs.load_stored_model(spark, data_dir)
    holdout_df = build_panel_tail(inputs.sales(spark, data_dir), HOLDOUT_DAYS)
    scored_df = model.score(build_training_features(holdout_df))
    return evaluation.add_errors(scored_df).select(
        "product", "sale_date", "quantity", "prediction", "predicted_units", "abs_error"
    )


def forecast_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON response for each request and return one nested forecast per matched product."""
    return jobs.answer(
        inputs.requests(spark, data_dir),
        read_order_tables(spark, data_dir),
        inputs.load_stored_model(spark, data_dir),
        make_unique_path(spark, "answers"),
    )


def forecast_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one prediction per product in the order history as JSON and return the predictions."""
    return jobs.predict_latest(
        read_order_tables(spark, data_dir),
        inputs.load_stored_model(spark, data_dir),
        make_unique_path(spark, "latest"),
    )


def forecast_requests_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recursive forecast for every requested product, one row per day."""
    return forecasting.flatten_forecasts(_forecast_request_entries(spark, data_dir))


def forecast_requests_as_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requests with the daily demand, product and calendar features used in training."""
    forecasts_df = forecasting.forecast_with_training_features(
        inputs.load_stored_model(spark, data_dir),
        inputs.entries(spark, data_dir),
        inputs.load_panel(spark, data_dir),
    )
    return forecasting.flatten_forecasts(forecasts_df)


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requests with a recursive three-point moving average instead of the model."""
    entries_df = inputs.entries(spark, data_dir)
    order_tables = read_order_tables(spark, data_dir)
    return forecasting.flatten_forecasts(
        forecasting.forecast_moving_average(entries_df, order_tables)
    )


def catalog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a 30-day forecast for every modelled product."""
    model = inputs.load_stored_model(spark, data_dir)
    sales_df = inputs.sales(spark, data_dir)
    return jobs.forecast_catalog(sales_df, model, make_unique_path(spark, "catalog"))


def weekly_demand_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's demand per modelled product, with intervals from past weekly errors."""
    model = inputs.load_stored_model(spark, data_dir)
    sales_df = inputs.sales(spark, data_dir)
    return forecasting.forecast_demand_intervals(model, sales_df)


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each requested forecast to the order lines it is based on."""
    return forecasting.combine_history_and_forecast(
        inputs.load_stored_model(spark, data_dir),
        inputs.entries(spark, data_dir),
        inputs.load_history_tail(spark, data_dir),
    )


def replay_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest past requests on point-in-time order history and return forecasts with actuals."""
    return forecasting.replay_requests(
        inputs.load_stored_model(spark, data_dir),
        inputs.entries(spark, data_dir),
        inputs.load_order_history(spark, data_dir),
    )


def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the replayed requests by forecast horizon."""
    return evaluation.compute_accuracy_by_horizon(
        replay_requests_as_of(spark, data_dir)
    )


def price_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's demand and revenue next week at 80% to 120% of its modal price."""
    return forecasting.forecast_price_scenarios(
        inputs.load_stored_model(spark, data_dir),
        inputs.load_history_tail(spark, data_dir),
        summarize_products(inputs.sales(spark, data_dir)),
    )


def upsert_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current forecast per product and day after upserting two loads.

    Forecasts for earlier requests are upserted first, followed by those for the latest week.
    """
    path = make_unique_path(spark, "current-forecasts")
    forecasts_df = checkpoint(_forecast_request_entries(spark, data_dir))
    max_received_date = forecasts_df.agg(to_date(F.max("received_at"))).collect()[0][0]
    is_recent = date_diff(lit(max_received_date), "received_at") < 7
    for load_id, load_filter in (("earlier", ~is_recent), ("latest-week", is_recent)):
        daily_df = forecasting.flatten_forecasts(
            forecasts_df.filter(load_filter), "received_at"
        )
        upsert_forecasts(daily_df, path, load_id)
    return StoredTables(spark, path).read(CURRENT_FORECASTS)


def _forecast_request_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_in_slices(
        inputs.load_stored_model(spark, data_dir),
        inputs.entries(spark, data_dir),
        get_recent_quantities(inputs.load_history_tail(spark, data_dir)),
    )
