"""Physical plan checks that the main queries scale: pruned scans, few shuffles, limit pushdown."""

import re

import pytest

from abasto.operators import panel, skew
from abasto.queries import cleaning, demand, forecasts, inputs, orders
from abasto.sources.exports import parse_records
from abasto.sources.tables import read_table
from tests.support import get_physical_plan, session_settings


@pytest.fixture
def plan(spark, data_dir, as_if_large):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda query: get_physical_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query", [cleaning.parse_sales_lines, cleaning.normalize_packs]
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, query):
    assert not re.search("Exchange|Python", plan(query))


def test_filters_do_not_reparse_lines(plan):
    assert not re.search("Filter .*RLIKE", plan(cleaning.normalize_packs))


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    assert "ReadSchema: struct<producto:string>" in plan(cleaning.pack_clauses)
    summary_plan = plan(demand.product_summary)
    assert "ReadSchema: struct<product:string,unit_price:double>" in summary_plan
    assert "PushedFilters: [IsNotNull(product)]" in summary_plan


@pytest.mark.parametrize(
    "query", [demand.training_features, demand.weekday_season_demand]
)
def test_dense_panel_is_not_shuffled(plan, query):
    downstream_plan, _ = plan(query).split("Generate explode(sequence")
    assert not re.search("Exchange hashpartitioning", downstream_plan)


def test_panel_partition_count_scales_with_dense_row_count(
    spark, data_dir, monkeypatch
):
    row_count = inputs.load_panel(spark, data_dir).count()
    monkeypatch.setattr(panel, "_PANEL_ROWS_PER_TASK", row_count // 40)
    assert inputs.load_training_features(spark, data_dir).rdd.getNumPartitions() > 40


def test_recent_order_state_uses_partial_window_group_limit(plan):
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan(orders.recent_order_state))


def test_earliest_order_lines_avoids_global_sort(plan):
    assert "TakeOrderedAndProject(limit=20" in plan(orders.earliest_order_lines)


def test_recursive_forecast_scores_in_single_arrow_pass(plan):
    assert plan(forecasts.forecast_requests_daily).count("MapInArrow") == 1


@pytest.mark.parametrize(
    "query",
    [
        forecasts.replay_requests_as_of,
        forecasts.forecast_requests_daily,
        forecasts.moving_average_forecast,
        orders.match_requests,
    ],
)
def test_hot_key_detection_does_not_rerun_decoding_or_forecasting(
    plan, query, monkeypatch
):
    original_hot_key_hashes = skew.hot_key_hashes
    captured_plans = []

    def spy_hot_key_hashes(df, keys):
        captured_plans.append(get_physical_plan(df))
        return original_hot_key_hashes(df, keys)

    monkeypatch.setattr(skew, "hot_key_hashes", spy_hot_key_hashes)
    plan(query)
    assert captured_plans
    assert not re.search("from_json|MapInArrow", "".join(captured_plans))


def test_panel_scans_sales_once_after_summary(plan):
    assert plan(demand.demand_panel).count("FileScan") == 1


def test_only_duplicate_deliveries_are_shuffled(spark, data_dir):
    records_plan = get_physical_plan(
        parse_records(read_table(spark, data_dir, "sales_csv_files"))
    )
    unique_branch, duplicate_branch = records_plan.split("Exchange hashpartitioning", 1)
    assert "LeftAnti" in unique_branch and "LeftSemi" in duplicate_branch
