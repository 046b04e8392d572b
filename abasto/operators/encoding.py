"""Model input encoding: seven numeric features followed by one-hot category indicators.

The feature manifest is built once from the training set, so a value is always encoded the same way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    concat_ws,
    get,
    lit,
    posexplode,
    substr,
)

from abasto.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from abasto.operators.frames import checkpoint_and_measure
from abasto.operators.ordering import add_row_numbers
from abasto.operators.skew import join_lookup
from abasto.session import checkpoint

NUMERIC = "numeric"


def indicator_name(category: str, value: Column | None = None) -> Column:
    """Return the one-hot feature name for a category value, such as ``weekday_Lunes``."""
    return concat(lit(f"{category}_"), col(category) if value is None else value)


def get_category_levels(df: DataFrame) -> DataFrame:
    """Return each distinct ``value`` per category; ``kind_no`` indexes ``CATEGORICAL_FEATURES``."""
    return df.select(
        posexplode(array(*CATEGORICAL_FEATURES)).alias("kind_no", "value")
    ).distinct()


def build_feature_manifest(train_df: DataFrame) -> DataFrame:
    """List the model's input features in order, as ``feature_no``, ``feature`` and ``kind``.

    The first level of each category is the baseline and gets no indicator.
    """
    levels = checkpoint(get_category_levels(train_df))
    baselines = levels.groupBy("kind_no").agg(F.min("value").alias("value"))
    # Safe to broadcast: one baseline per category, so only three rows.
    encoded_levels = levels.join(broadcast(baselines), ["kind_no", "value"], "anti")
    category = get(lit(list(CATEGORICAL_FEATURES)), "kind_no")
    indicators = add_row_numbers(
        encoded_levels, [], ["kind_no", "value"], "place"
    ).select(
        (col("place") + len(NUMERIC_FEATURES) - 1).cast("int").alias("feature_no"),
        concat_ws("_", category, "value").alias("feature"),
        category.alias("kind"),
    )
    numerics = train_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(list(NUMERIC_FEATURES))).alias("feature_no", "feature"),
        lit(NUMERIC).alias("kind"),
    )
    return numerics.unionByName(indicators)


def build_design_matrix(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Encode feature rows sparsely, as ``numeric_values`` and the indices of ``active_indicators``.

    Baseline levels and levels missing from the manifest set no indicator.
    """
    sized_manifest = checkpoint_and_measure(manifest)
    for category in CATEGORICAL_FEATURES:
        index_lookup = sized_manifest.frame.filter(col("kind") == category).select(
            substr("feature", lit(len(category) + 2)).alias(category),
            col("feature_no").alias(f"{category}_no"),
        )
        if category == "product":
            df = join_lookup(df, index_lookup, [category], "left")
        else:
            # Safe to broadcast: at most one row per weekday or season.
            df = df.join(broadcast(index_lookup), category, "left")
    active_indices = array_compact(
        array(*(f"{name}_no" for name in CATEGORICAL_FEATURES))
    )
    return df.select(
        "product",
        "sale_date",
        "split",
        col("quantity").alias("label"),
        array(*NUMERIC_FEATURES).alias("numeric_values"),
        active_indices.alias("active_indicators"),
        lit(sized_manifest.rows).alias("feature_count"),
    )
