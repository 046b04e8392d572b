"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from abasto.operators.frames import (
    SizedCheckpoint,
    checkpoint_and_measure,
    coalesce_to_cores,
    make_unique_column_name,
)
from abasto.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    checkpoint,
    limit,
    get_shuffle_partitions,
)

# Any hot key beyond this limit holds under 0.1% of the rows. It is joined unsalted, and adaptive
# query execution splits its partition if that is still too large.
MAX_HOT_KEYS = 1000
_SKETCH_SLOTS = 8 * MAX_HOT_KEYS


def hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each key, including null, that exceeds the per-task row limit.

    Each partition reports only its most frequent keys, using a top-k sketch. The result is capped
    at the number of shuffle partitions, as any further key has fewer rows than an average partition.
    """
    spark = rows.sparkSession
    top_keys = expr(f"approx_top_k(hash, {MAX_HOT_KEYS}, {_SKETCH_SLOTS})")
    key_counts = (
        rows.select(
            spark_partition_id().alias("partition"), xxhash64(*keys).alias("hash")
        )
        .groupBy("partition")
        .agg(top_keys.alias("busiest"))
        .select(inline("busiest").alias("hash", "rows"))
        .groupBy("hash")
        .agg(F.sum("rows").alias("rows"))
    )
    hot_keys = key_counts.filter(col("rows") > limit(spark, ROWS_PER_TASK)).orderBy(
        desc("rows")
    )
    return [
        row.hash
        for row in hot_keys.take(min(get_shuffle_partitions(spark), MAX_HOT_KEYS))
    ]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | SizedCheckpoint,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    is_costly: bool = False,
) -> DataFrame:
    """Join ``rows`` to a derived lookup table with few rows per key (inner, left, semi or anti).

    The lookup is broadcast if its measured size is within the limit; pass a ``SizedCheckpoint`` to
    reuse it. Otherwise it is shuffled and the hot keys of ``rows`` are salted. Detecting hot keys
    scans ``rows`` again. To avoid recomputing them, pass a cheaper ``key_source`` with the same
    keys, or set ``is_costly`` to checkpoint ``rows`` first.
    """
    _validate_join_type(how)
    lookup = checkpoint_and_measure(lookup)
    if lookup.size_bytes <= limit(rows.sparkSession, BROADCAST_BYTES):
        return rows.join(broadcast(coalesce_to_cores(lookup.frame)), list(keys), how)
    rows = checkpoint(rows) if is_costly else rows
    return _salted_join(rows, lookup.frame.hint("merge"), keys, how, key_source)


def join_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_lookup`` without checkpointing; Spark auto-broadcasts a small ``table``."""
    _validate_join_type(how)
    if _is_auto_broadcast(table):
        return rows.join(table, list(keys), how)
    return _salted_join(rows, table, keys, how, key_source)


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by non-null ``key``, keeping the row that sorts last.

    Counting uses only the key column, and only rows with duplicate keys are shuffled. This avoids
    a full shuffle of tables with large text columns and few duplicates.
    """
    duplicate_flags = (
        rows.select(key).groupBy(key).agg((count("*") > 1).alias(f"{key}_repeats"))
    )
    duplicate_keys = checkpoint_and_measure(
        duplicate_flags.filter(col(f"{key}_repeats")).select(key)
    )
    if not duplicate_keys.rows:
        return rows
    last_row = F.max(struct("*")).alias(f"{key}_row")
    deduplicated = (
        join_lookup(rows, duplicate_keys, [key], "semi").groupBy(key).agg(last_row)
    )
    unique_rows = join_lookup(rows, duplicate_keys, [key], "anti")
    return unique_rows.unionByName(deduplicated.select(f"{key}_row.*")).select(
        *rows.columns
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    key_source: DataFrame | None,
) -> DataFrame:
    """Join with hot keys salted across shuffle partitions, replicating only their lookup rows.

    The salt is derived from the source partition id. This spreads even exact duplicates, and keeps
    each row's target partition the same when a task is retried.
    """
    hot_hashes = hot_key_hashes(rows if key_source is None else key_source, keys)
    if not hot_hashes:
        return rows.join(lookup, list(keys), how)
    # Equal values produce the same hash only if both sides use the same data type.
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    num_salts = when(
        key_hash.isin(hot_hashes), get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salt_col = make_unique_column_name("salt", rows, lookup)
    salted_rows = rows.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def _is_auto_broadcast(table: DataFrame) -> bool:
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}")
