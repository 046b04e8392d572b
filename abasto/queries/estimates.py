"""Approximate queries that run in a single pass with bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from abasto.operators import sketches
from abasto.queries import inputs


def approx_quantity_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and IQR fences of sold quantities."""
    return sketches.approx_quantity_fences(inputs.load_export_lines(spark, data_dir))


def approx_error_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95th percentile of absolute error for each run."""
    return sketches.approx_error_threshold(
        inputs.load_logged_errors(spark, data_dir), ["run_id"]
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold per month and overall."""
    return sketches.approx_distinct_products(inputs.sales(spark, data_dir))


def approx_busiest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for more than about 0.2% of the sales lines."""
    return sketches.approx_frequent_products(inputs.sales(spark, data_dir))
