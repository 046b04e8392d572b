"""Skew-tolerant ordered computations over groups of any size.

A plain window processes a whole group in one task. These operators instead range-partition the rows
into evenly sized blocks, apply the window per block and pass minimal state across block boundaries.

``group_cols`` must be non-null; ``order_cols`` sort ascending and must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from abasto.functions.rolling import lag_columns
from abasto.operators.skew import hot_key_hashes
from abasto.session import ROWS_PER_TASK, checkpoint, limit, get_shuffle_partitions

SortKey = Sequence[Column | str]


def get_last_n_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: SortKey, n: int
) -> DataFrame:
    """Return the last ``n`` rows of each group, ranked by ``recency`` (1 is the last row).

    Spark applies the limit in every task before the shuffle, so hot keys add no extra cost.
    """
    desc_window = Window.partitionBy(*group_cols).orderBy(*map(desc, order_cols))
    ranked = df.withColumn("recency", row_number().over(desc_window))
    return ranked.filter(col("recency") <= n)


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: SortKey,
    value: Column,
    output_col: str,
    estimated_rows: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    If given, ``estimated_rows`` caps the number of tasks at what that many rows require.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if estimated_rows is not None:
        num_partitions = min(
            num_partitions, estimated_rows // limit(df.sparkSession, ROWS_PER_TASK) + 1
        )
    blocks = _assign_range_blocks(df, [*group_cols, *order_cols], num_partitions)
    block_window = Window.partitionBy("block", *group_cols).orderBy(*order_cols)
    block_running_total = F.sum(value).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a block's first group can start in an earlier block, so each block has at most one offset.
    block_offsets = (
        blocks.groupBy("block", *group_cols)
        .agg(F.sum(value).alias("subtotal"))
        .select(
            "block",
            *group_cols,
            F.sum("subtotal").over(preceding_window).alias("carried")
        )
        .dropna(subset=["carried"])
    )
    return (
        blocks.join(broadcast(block_offsets), ["block", *group_cols], "left")
        .transform(_repartition_by_block, num_partitions)
        .withColumn(output_col, block_running_total + zeroifnull("carried"))
        .select(*df.columns, output_col)
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: SortKey,
    output_col: str,
    estimated_rows: int | None = None,
) -> DataFrame:
    """Add 1-based row numbers within each group, or globally if ``group_cols`` is empty."""
    return add_running_total(
        df, group_cols, order_cols, lit(1), output_col, estimated_rows
    )


def add_lags(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: SortKey,
    column: str,
    num_lags: int,
) -> DataFrame:
    """Add ``lag_columns`` with the values of ``column`` in the group's previous ``num_lags`` rows.

    Uses a plain window if there are no hot keys.
    """

    def build_lag_columns(*keys: str) -> dict[str, Column]:
        return lag_columns(
            column, Window.partitionBy(*keys).orderBy(*order_cols), num_lags
        )

    df = checkpoint(df)
    if not hot_key_hashes(df, group_cols):
        return df.withColumns(build_lag_columns(*group_cols))

    num_partitions = get_shuffle_partitions(df.sparkSession)
    blocks = _assign_range_blocks(df, [*group_cols, *order_cols], num_partitions)
    # Copy a group's last rows in each block into its next blocks so lags work across boundaries.
    following_window = (
        Window.partitionBy(*group_cols).orderBy(*order_cols).rowsBetween(1, num_lags)
    )
    overlap_rows = (
        get_last_n_rows(blocks, ["block", *group_cols], order_cols, num_lags)
        .withColumn("borrowers", collect_set("block").over(following_window))
        .withColumn("block", explode(array_except("borrowers", array("block"))))
        .select(*blocks.columns, lit(True).alias("is_lent"))
    )
    return (
        blocks.withColumn("is_lent", lit(False))
        .unionByName(overlap_rows)
        .transform(_repartition_by_block, num_partitions)
        .withColumns(build_lag_columns("block", *group_cols))
        .filter(~col("is_lent"))
        .drop("block", "is_lent")
    )


def _assign_range_blocks(df: DataFrame, sort_key: SortKey, tasks: int) -> DataFrame:
    """Range-partition and sort by ``sort_key``, adding the partition id as ``block``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable when it is
    reused.
    """
    partitioned = df.repartitionByRange(tasks, *sort_key)
    ordered = partitioned.sortWithinPartitions(*sort_key)
    return checkpoint(ordered.withColumn("block", spark_partition_id()))


def _repartition_by_block(blocks: DataFrame, tasks: int) -> DataFrame:
    """Assign one block per partition; a window's hash partitioning would spread them unevenly."""
    return blocks.repartitionById(tasks, "block")
