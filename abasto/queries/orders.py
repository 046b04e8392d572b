"""Queries over the order database: order history, data quality checks and features."""

from pyspark.sql import DataFrame, SparkSession

from abasto.operators import orders, readiness
from abasto.operators.features import add_initial_forecast_features, filter_train_rows
from abasto.queries import inputs
from abasto.sources.tables import read_order_tables, read_table


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with their order date and product name."""
    return inputs.load_order_history(spark, data_dir)


def unusable_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with an orphaned foreign key or a missing name, date or quantity."""
    return orders.find_invalid_order_lines(read_order_tables(spark, data_dir))


def earliest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest order lines as a preview of the forecast input."""
    return orders.get_earliest_lines(inputs.load_order_history(spark, data_dir))


def order_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-step forecast features for every order line that has a product name."""
    return orders.build_history_features(inputs.load_order_history(spark, data_dir))


def recent_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's last three quantities and initial multi-day forecast features."""
    return add_initial_forecast_features(
        orders.get_recent_quantities(inputs.load_history_tail(spark, data_dir))
    )


def order_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled daily demand and training features from orders instead of sales history."""
    return orders.build_order_panel_features(inputs.load_order_history(spark, data_dir))


def match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the requested products that have order history and will be forecast."""
    return orders.match_requests(
        inputs.entries(spark, data_dir), inputs.load_order_history(spark, data_dir)
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's distribution between training and the two forecast jobs."""
    train_df = filter_train_rows(inputs.load_training_features(spark, data_dir))
    return readiness.compute_training_serving_skew(
        train_df, inputs.load_history_tail(spark, data_dir)
    )


def catalog_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalog names a model trained on the sales history would recognize."""
    products_df = read_table(spark, data_dir, "products")
    return readiness.compute_catalog_name_coverage(
        products_df, inputs.sales(spark, data_dir)
    )
