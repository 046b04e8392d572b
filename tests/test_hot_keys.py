"""Joins, windows and quantiles stay correct and evenly partitioned when one key is hot."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from abasto.operators.ordering import (
    add_lags,
    get_last_n_rows,
    add_row_numbers,
    add_running_total,
)
from abasto.operators.skew import hot_key_hashes, join_lookup, join_table
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)

SCHEMA = "key string, place int, value double"


def make_rows() -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 400 + [f"k{rng.randrange(40)}" for _ in range(200)]
    values = (rng.choice([None, 0.0, 0.0, rng.randrange(-50, 50) / 4]) for _ in keys)
    return sorted(
        zip(keys, rng.sample(range(len(keys)), len(keys)), values, strict=True)
    )


ROWS = make_rows()
ROWS_BY_KEY = {key: list(rows) for key, rows in groupby(ROWS, lambda row: row[0])}


@pytest.fixture
def rows(spark):
    return frame(spark, random.Random(4).sample(ROWS, len(ROWS)), SCHEMA)


@pytest.fixture
def uncoalesced(spark, as_if_large):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


def get_max_partition_fraction(df) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.mark.parametrize("join", [join_lookup, join_table])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, rows, any_size, join, how):
    rows = rows.union(frame(spark, [(None, -1, 1.0)] * 20, SCHEMA))
    lookup_df = frame(
        spark, [("hot", 1), ("k1", 2), ("other", 3), (None, 4)], "key string, extra int"
    )
    assert_same_rows(
        join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_lookup_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="full"):
        join_lookup(rows, rows, ["key"], "full")


@pytest.mark.parametrize("join", [join_lookup, join_table])
@pytest.mark.parametrize("hot_key", [7, None])
def test_large_lookup_uses_sort_merge_join_and_balances_duplicate_rows(
    spark, uncoalesced, join, hot_key
):
    join_key = when(col("id") % 3 > 0, hot_key).otherwise(col("id"))
    skewed_df = spark.range(600, numPartitions=8).select(join_key.alias("key"))
    lookup_df = spark.range(600).select(col("id").cast("int").alias("key"), "id")
    joined_df = join(skewed_df, lookup_df, ["key"], "left")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert get_max_partition_fraction(joined_df) < 0.4
    assert all(row.key == row.id for row in joined_df.collect())


def test_hot_key_count_is_capped_at_partition_count(rows, as_if_large):
    hashes = hot_key_hashes(rows, ["key"])
    assert len(hashes) == 8
    assert rows.filter(xxhash64("key") == hashes[0]).count() == len(ROWS_BY_KEY["hot"])


def test_get_last_n_rows(rows):
    expected = [
        (*row, recency)
        for group in ROWS_BY_KEY.values()
        for recency, row in enumerate(reversed(group[-3:]), 1)
    ]
    assert_same_rows(
        collect_sorted_tuples(get_last_n_rows(rows, ["key"], ["place"], 3)), expected
    )


def test_add_running_total(rows):
    totals_df = add_running_total(rows, ["key"], ["place"], col("place"), "total")
    expected = [
        total
        for group in ROWS_BY_KEY.values()
        for total in accumulate(row[1] for row in group)
    ]
    assert [row[-1] for row in collect_sorted_tuples(totals_df)] == expected


def test_add_row_numbers_without_partition_keys(rows):
    numbered_df = add_row_numbers(rows, [], ["key", "place"], "number")
    assert collect_sorted_tuples(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(ROWS, 1)
    ]


def test_add_lags(rows, any_size):
    expected = [
        (*row, *(group[i - lag][2] if i >= lag else None for lag in (1, 2)))
        for group in ROWS_BY_KEY.values()
        for i, row in enumerate(group)
    ]
    assert (
        collect_sorted_tuples(add_lags(rows, ["key"], ["place"], "value", 2))
        == expected
    )


def test_lags_span_single_row_blocks(spark, as_if_large):
    df = frame(spark, [("hot", position, position) for position in range(7)], SCHEMA)
    lags = collect_sorted_tuples(
        add_lags(df, ["key"], ["place"], "value", 3), "place", "value_3"
    )
    assert lags == list(enumerate([None, None, None, 0, 1, 2, 3]))


def test_hot_key_is_split_across_partitions(rows, uncoalesced):
    assert (
        get_max_partition_fraction(add_lags(rows, ["key"], ["place"], "value", 2)) < 0.2
    )
    assert (
        get_max_partition_fraction(add_row_numbers(rows, ["key"], ["place"], "number"))
        < 0.2
    )
