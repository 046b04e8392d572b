"""Training jobs build the dense panel once, never shuffle it, and unpersist their cached data."""

import pytest

from abasto.functions import rolling
from abasto.operators.features import build_leak_free_features, build_training_features
from abasto.operators.panel import build_panel
from abasto.session import cached
from tests.support import fail, get_physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def sales(spark):
    return spark.range(3 * 130, numPartitions=2).selectExpr(
        "concat('P', id % 3) as product",
        "double(id % 11) as quantity",
        "2.5d as unit_price",
        "date_add('2024-01-01', int(id div 3)) as sale_date",
    )


@pytest.fixture(scope="module")
def panel(sales):
    return build_panel(sales, more_than=0)


def assert_cached_in_place(plans: list[str], expected_count: int) -> None:
    assert len(plans) == expected_count
    for plan in plans:
        downstream_plan, explode_node, _ = plan.partition("Generate explode(sequence")
        assert explode_node and "InMemoryTableScan" in downstream_plan
        assert "Exchange hashpartitioning(product" not in downstream_plan


def test_cached_unpersists_on_error_and_preserves_existing_cache(spark):
    df = spark.range(7)
    with pytest.raises(InterruptedError), cached(df):
        with cached(df):
            assert df.count() == 7
        assert df.storageLevel.useMemory
        fail()
    assert not df.storageLevel.useMemory


def test_leak_free_features_sort_dense_panel_once(panel):
    plan = get_physical_plan(build_leak_free_features(panel))
    assert plan.partition("Generate explode(sequence")[0].count("Sort [product") == 1


def test_long_window_uses_array_aggregate_and_matches_unrolled_sum(panel, monkeypatch):
    array_aggregate_df = build_leak_free_features(panel, window=28)
    assert "aggregate(array(" in get_physical_plan(array_aggregate_df)
    monkeypatch.setattr(rolling, "_MOST_WRITTEN_TERMS", 28)
    assert collect_sorted_tuples(array_aggregate_df) == collect_sorted_tuples(
        build_leak_free_features(panel, window=28)
    )
