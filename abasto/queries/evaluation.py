"""Queries over the logged holdout predictions of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from abasto.operators import evaluation
from abasto.queries import inputs

RUN_KEY = ("run_id",)


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction rounded to whole units, with its errors and error class."""
    classified_df = evaluation.classify_errors(
        inputs.load_logged_errors(spark, data_dir), RUN_KEY
    )
    return classified_df.drop("prediction", "error_threshold")


def error_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's row count and absolute error across the four error classes."""
    classified_df = evaluation.classify_errors(
        inputs.load_logged_errors(spark, data_dir), RUN_KEY
    )
    return evaluation.summarize_error_classes(classified_df, RUN_KEY)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared, mean absolute error and SMAPE for each run."""
    return evaluation.compute_accuracy_metrics(
        inputs.load_logged_errors(spark, data_dir), RUN_KEY
    )


def product_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the products in each run by mean absolute error, highest first."""
    return evaluation.compute_product_accuracy(
        inputs.load_logged_errors(spark, data_dir), RUN_KEY
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted time series for each run and product."""
    return evaluation.collect_actual_vs_predicted(
        inputs.load_logged_errors(spark, data_dir), RUN_KEY
    )


def naive_baseline_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with a naive baseline that predicts the previous day's demand."""
    return evaluation.compare_to_naive_baseline(
        inputs.load_logged_errors(spark, data_dir), RUN_KEY
    )
