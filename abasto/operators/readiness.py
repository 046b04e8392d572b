"""Checks for differences between the model's training data and its inputs at forecast time."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from abasto.functions.packs import base_name
from abasto.operators.features import describe_features, add_initial_forecast_features
from abasto.operators.frames import checkpoint_and_measure
from abasto.operators.orders import (
    build_latest_features,
    filter_named_lines,
    get_recent_history,
    get_recent_quantities,
)
from abasto.operators.sales import FREQUENT_LINE_THRESHOLD, count_lines_by_product
from abasto.operators.skew import join_lookup


def compute_training_serving_skew(train: DataFrame, history: DataFrame) -> DataFrame:
    """Describe history feature distributions in training and in one-step and recursive forecasts."""
    recent_history = get_recent_history(history)
    features_by_source = {
        "training": train,
        "one_step": build_latest_features(recent_history),
        "recursive": add_initial_forecast_features(
            get_recent_quantities(recent_history)
        ),
    }
    summaries = [
        describe_features(df, source) for source, df in features_by_source.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def compute_catalog_name_coverage(
    products: DataFrame, sales: DataFrame, more_than: int = FREQUENT_LINE_THRESHOLD
) -> DataFrame:
    """Report whether each catalogue name is modelled by exact name, by base name or not at all."""
    line_counts = checkpoint_and_measure(count_lines_by_product(sales))

    def add_line_count(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        joined = join_lookup(
            df.withColumn("product", col(key_col)), line_counts, ["product"], "left"
        )
        return joined.select(
            *df.columns, coalesce("line_count", lit(0)).alias(output_col)
        )

    names = (
        filter_named_lines(products)
        .groupBy("product_name")
        .agg(count("*").alias("listings"))
    )
    names = names.withColumn("base_name", base_name(col("product_name")))
    names = add_line_count(
        add_line_count(names, "product_name", "own_lines"), "base_name", "base_lines"
    )
    return names.withColumn(
        "status",
        when(col("own_lines") > more_than, "modelled")
        .when(col("base_lines") > more_than, "modelled_as_base")
        .when(greatest("own_lines", "base_lines") > 0, "too_few_lines")
        .otherwise("unknown"),
    )
