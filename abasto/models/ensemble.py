"""The tree ensemble used to serve forecasts, stored as a table of trees with named features.

The score is the sum of one leaf value per tree. A split routes to ``missing_node`` if its feature
is null, to ``yes_node`` if it is below the threshold, and to ``no_node`` otherwise. Any model whose
trees can be exported to this format can be served.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    when,
)

from abasto.errors import InputError
from abasto.models import kernels
from abasto.operators.encoding import NUMERIC, indicator_name
from abasto.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from abasto.sources import files
from abasto.sources.outputs import resolve_input_path
from abasto.sources.tables import SCHEMAS, read_parquet

# The largest model in the default hyperparameter search has about 600,000 nodes.
MAX_NODES = 2_000_000

# Days per forecast slice. The unbounded size fits any horizon in a single slice.
SLICE_DAYS = 256
UNBOUNDED_SLICE_DAYS = 2**31 - 1

# Directory and file names in a saved model.
MODEL_PART = "model"
TREES_PART = "trees"
DESCRIPTION_FILE = "model.json"


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble loaded for inference."""

    trees: kernels.TreeArrays

    @classmethod
    def from_table(cls, trees: DataFrame) -> "Ensemble":
        """Load a table of trees, which must be small enough to send to every task."""
        nodes = trees.select("tree_id", inline("nodes")).limit(MAX_NODES + 1).toArrow()
        if not len(nodes):
            raise InputError("The model has no tree")
        if len(nodes) > MAX_NODES:
            raise InputError(f"The model has more than {MAX_NODES:,} nodes")
        return cls(_build_tree_arrays(nodes.to_pandas()))

    def score(self, rows: DataFrame, identity: bool = True) -> DataFrame:
        """Add a raw ``prediction`` column to rows containing the numeric features.

        If ``identity`` is true, the one-hot indicators for each row's product, weekday and season
        are set to 1. Otherwise all indicators are 0 and those columns are not required.
        """
        trees = self.trees

        @arrow_udf("double")
        def tree_score(
            numeric_features: pa.Array, active_indicators: pa.Array
        ) -> pa.Array:
            return kernels.score_rows(trees, numeric_features, active_indicators)

        null_indicator = lit(None).cast("string")
        active_indicators = struct(
            *(
                indicator_name(feature) if identity else null_indicator
                for feature in CATEGORICAL_FEATURES
            )
        )
        return rows.withColumn(
            "prediction", tree_score(struct(*NUMERIC_FEATURES), active_indicators)
        )

    def forecast(
        self,
        series: DataFrame,
        as_trained: bool = False,
        slice_days: int = UNBOUNDED_SLICE_DAYS,
    ) -> DataFrame:
        """Run ``forecast_series`` with this model; ``series`` must also have ``unit_price``.

        By default, features match ``add_initial_forecast_features`` and no indicators are set.
        ``as_trained`` uses the leakage-free training features instead, with indicators for
        ``product`` and for each day after ``origin``. A non-null ``season`` overrides the season
        derived from the date.
        """
        kernel = kernels.as_trained if as_trained else kernels.from_orders
        return forecast_series(series, partial(kernel, self.trees), slice_days)


def forecast_series(
    series: DataFrame, forecaster: kernels.Forecaster, slice_days: int
) -> DataFrame:
    """Add ``path``, a recursive forecast: each daily prediction is rounded, clipped and fed back.

    Each input row is a series with its recent ``quantities`` and a horizon in ``days``. It produces
    one row per slice of ``slice_days`` (at least one), whose path starts at day ``first_step``.
    With ``SLICE_DAYS``, task memory usage is independent of the horizon.
    """
    forecast_partition = partial(kernels.forecast_slices, forecaster, slice_days)
    schema = f"{series.schema.toDDL()}, first_step int, path array<double>"
    return series.mapInArrow(forecast_partition, schema)


def read_trees(spark: SparkSession, path: str) -> DataFrame:
    """Read trees from ``path``: a table of trees, a saved model, or a training job's output."""
    model_dir = resolve_input_path(spark, path, MODEL_PART)
    if files.exists(spark, f"{model_dir}/{TREES_PART}"):
        model_dir = f"{model_dir}/{TREES_PART}"
    elif files.exists(spark, f"{model_dir}/{DESCRIPTION_FILE}"):
        raise InputError(
            f"The model at {model_dir} has another rolling window than forecasts use"
        )
    return read_parquet(spark, model_dir, SCHEMAS["model_trees"], "The model")


def load_ensemble(spark: SparkSession, path: str) -> Ensemble:
    """Load a model from any path accepted by ``read_trees``; raise a clear error if missing."""
    return Ensemble.from_table(read_trees(spark, path))


def summarize_feature_usage(trees: DataFrame) -> DataFrame:
    """Return the split count, tree count and threshold range for each model feature."""
    if trees.isEmpty():
        raise InputError("The model has no tree")
    splits = trees.select("tree_id", inline("nodes")).dropna(subset=["feature"])
    numeric_features = trees.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(NUMERIC_FEATURES))).alias("feature")
    )
    kind = when(col("feature").isin(*NUMERIC_FEATURES), NUMERIC).otherwise("indicator")
    return (
        splits.unionByName(numeric_features, allowMissingColumns=True)
        .groupBy("feature", kind.alias("kind"))
        .agg(
            count("tree_id").alias("split_count"),
            count_distinct("tree_id").alias("tree_count"),
            F.min("threshold").alias("min_threshold"),
            F.max("threshold").alias("max_threshold"),
        )
    )


def _build_tree_arrays(nodes: pd.DataFrame) -> kernels.TreeArrays:
    """Map node ids to array indices, and feature names to input columns and indicator codes."""
    nodes = nodes.sort_values(["tree_id", "node_id"], ignore_index=True)
    is_split = nodes["feature"].notna().to_numpy()
    node_index = pd.MultiIndex.from_frame(nodes[["tree_id", "node_id"]])

    def get_child_indices(child_column: str) -> np.ndarray:
        child_ids = nodes[child_column].where(is_split, nodes["node_id"])
        return node_index.get_indexer(
            pd.MultiIndex.from_arrays([nodes["tree_id"], child_ids])
        )

    children = np.column_stack(
        [get_child_indices(f"{branch}_node") for branch in ("yes", "no", "missing")]
    )
    roots = np.flatnonzero(nodes["node_id"] == 0)
    if (children < 0).any() or len(roots) != nodes["tree_id"].nunique():
        raise InputError("The model has a tree that lacks its root or a child")

    indicators = sorted(set(nodes["feature"].dropna()) - set(NUMERIC_FEATURES))
    column_indices = {name: index for index, name in enumerate(NUMERIC_FEATURES)}
    for name in indicators:
        # An indicator with an unknown prefix can use any categorical column: it never matches.
        prefix = name.partition("_")[0]
        category_index = (
            CATEGORICAL_FEATURES.index(prefix) if prefix in CATEGORICAL_FEATURES else 0
        )
        column_indices[name] = len(NUMERIC_FEATURES) + category_index
    codes = {name: code for code, name in enumerate(indicators)}
    return kernels.TreeArrays(
        indicators=pa.array(indicators, pa.string()),
        roots=roots,
        column=nodes["feature"].map(column_indices).fillna(0).to_numpy(np.intp),
        code=nodes["feature"].map(codes).to_numpy(float),
        threshold=nodes["threshold"].to_numpy(float),
        children=children.ravel(),
        leaf_value=nodes["leaf_value"].to_numpy(float),
        depth=_compute_max_depth(roots, children, is_split),
    )


def _compute_max_depth(
    roots: np.ndarray, children: np.ndarray, is_split: np.ndarray
) -> int:
    frontier = roots
    for depth in range(len(children) + 1):
        frontier = np.unique(children[frontier[is_split[frontier]]])
        if not frontier.size:
            return depth
    raise InputError("The model has a tree with a cycle")
