"""Queries that transform sales lines into daily demand, features and the design matrix."""

from pyspark.sql import DataFrame, SparkSession

from abasto.operators import encoding, features, panel, sales
from abasto.operators.cleaning import clean_sales
from abasto.plans import incremental
from abasto.plans.training import publish_manifest
from abasto.queries import inputs
from abasto.session import checkpoint, make_unique_path


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sales history: line and product counts, date range and expected panel size."""
    return sales.profile_history(inputs.sales(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's modal price and line count, and whether it is modelled."""
    return sales.summarize_products(inputs.sales(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total quantity and mean price by product and sale date."""
    return sales.aggregate_daily_sales(inputs.sales(spark, data_dir))


def demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled daily demand of frequently sold products."""
    return inputs.load_panel(spark, data_dir)


def raw_sales_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export and build the demand panel from it."""
    clean_df = sales.nullify_blank_products(
        clean_sales(inputs.load_export_lines(spark, data_dir))
    )
    return panel.build_panel(
        checkpoint(clean_df.drop("weekday", "season", "log_quantity"))
    )


def weekday_season_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each modelled product's daily demand by weekday and season."""
    return panel.compute_weekday_season_demand(inputs.load_panel(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panel by date and add rolling features that include the current day's quantity."""
    return inputs.load_training_features(spark, data_dir)


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panel by date and add features from prior days only, avoiding target leakage."""
    return features.build_leak_free_features(inputs.load_panel(spark, data_dir))


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ordered list of the model's input features."""
    return publish_manifest(
        inputs.load_training_features(spark, data_dir),
        make_unique_path(spark, "manifest"),
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the train and holdout rows using a feature manifest built from the train split."""
    features_df = checkpoint(inputs.load_training_features(spark, data_dir))
    return encoding.build_design_matrix(
        features_df,
        encoding.build_feature_manifest(features.filter_train_rows(features_df)),
    )


def merge_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sales as of a week ago, merge in the latest week's loads and return the table."""
    path = make_unique_path(spark, "daily-sales")
    base_df, increment_df = incremental.split_latest_loads(
        inputs.sales(spark, data_dir)
    )
    incremental.merge_sales(base_df, path, "base")
    incremental.merge_sales(increment_df, path, "latest-week")
    return incremental.read_daily_sales(spark, path)


def refresh_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as of a week ago, refresh it with the latest week's loads and return it."""
    path = make_unique_path(spark, "panel")
    base_df, increment_df = incremental.split_latest_loads(
        inputs.sales(spark, data_dir)
    )
    incremental.refresh_panel(base_df, path, "base")
    incremental.refresh_panel(increment_df, path, "latest-week")
    return incremental.read_panel(spark, path)
