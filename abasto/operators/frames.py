"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    lit,
    octet_length,
    struct,
    unix_date,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    MapType,
    StringType,
    StructType,
)

from abasto.errors import InputError
from abasto.session import checkpoint

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_FIELD_BYTES = 16
_MAX_RANGES = 32


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with its exact row count and approximate size in memory."""

    frame: DataFrame
    rows: int
    size_bytes: int


def checkpoint_and_measure(df: DataFrame | SizedCheckpoint) -> SizedCheckpoint:
    """Checkpoint and measure a DataFrame, so strategies use measured rather than estimated size."""
    if isinstance(df, SizedCheckpoint):
        return df
    checkpointed_df = checkpoint(df)
    varlen_cols = [
        f.name
        for f in checkpointed_df.schema
        if isinstance(f.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    size_exprs = [F.sum(octet_length(col(name).cast("string"))) for name in varlen_cols]
    row_count, *sizes = (
        coalesce_to_cores(checkpointed_df).agg(count("*"), *size_exprs).collect()[0]
    )
    fixed_bytes = row_count * len(checkpointed_df.columns) * _FIELD_BYTES
    return SizedCheckpoint(
        checkpointed_df, row_count, fixed_bytes + sum(size or 0 for size in sizes)
    )


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce a checkpoint to one partition per core, since task overhead dominates light work."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from the query plan."""
    null_cols = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_cols).limit(0)


def prefilter_by_ranges(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Keep rows whose integer or date ``column`` is in ``values``, possibly with nearby rows too.

    The single column of ``values`` is covered by a few range predicates that are pushed down to the
    scan. IDs and dates mostly increase, so Parquet statistics let it skip most historical data.
    """
    values = values.dropna()
    is_date = isinstance(values.schema[0].dataType, DateType)
    int_value = unix_date(values[0]) if is_date else values[0]
    min_value, max_value = values.agg(F.min(int_value), F.max(int_value)).first()
    if min_value is None:
        return df.limit(0)
    bucket = floor(int_value / float((max_value - min_value) // _MAX_RANGES + 1))
    bound_sql = "date_from_unix_date({})" if is_date else "{}"
    predicates = (
        f"`{column}` >= {bound_sql.format(low)} and `{column}` <= {bound_sql.format(high)}"
        for _, low, high in values.groupBy(bucket)
        .agg(F.min(int_value), F.max(int_value))
        .collect()
    )
    return df.filter(" or ".join(predicates))


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise a single ``InputError`` listing all missing columns, if there are any."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise InputError(
            f"{dataset_name} lacks the column(s) {', '.join(missing_cols)}"
        )


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, for expensive expressions used in downstream filters.

    The optimiser inlines a projected expression into every filter that references it. It cannot do
    so through a generator, so each expression is evaluated once per row.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *other_cols, inline(array(struct(*columns)))
    )
