"""Tests for sales aggregations, the demand panel, its features and their encoding."""

import math
from datetime import date, timedelta
from statistics import fmean, stdev

import pytest
from pyspark.sql.functions import col

from abasto.operators.encoding import build_design_matrix, build_feature_manifest
from abasto.operators.features import (
    HISTORY_FEATURES,
    NUMERIC_FEATURES,
    build_leak_free_features,
    filter_train_rows,
    build_training_features,
)
from abasto.operators.panel import (
    build_panel,
    build_panel_tail,
    compute_weekday_season_demand,
)
from abasto.operators.sales import (
    aggregate_daily_sales,
    profile_history,
    summarize_products,
)
from abasto.sources.tables import SALES_SCHEMA
from tests.support import assert_same_rows, frame, collect_sorted_tuples


def day(day_number: int) -> date:
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def make_panel_df(spark, first_day: int = 1, **quantities_by_product: list[float]):
    rows = [
        (product, quantity, 1.0, day(day_number))
        for product, quantities in quantities_by_product.items()
        for day_number, quantity in enumerate(quantities, first_day)
    ]
    return build_panel(frame(spark, rows, SALES_SCHEMA), more_than=0)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        ("AZUCAR", 5, 2.5, day(2)),
        ("AZUCAR", 20, 3.0, day(2)),
        ("AZUCAR", 3, 2.5, day(4)),
        ("AZUCAR", 4, 3.0, day(5)),
        ("AZUCAR", -6, None, day(5)),
        ("SAL", 5, None, day(1)),
        ("SAL", 5, None, day(6)),
        (None, 1, 1.0, day(9)),
    ]
    return frame(spark, rows, SALES_SCHEMA)


def test_summary_uses_lowest_modal_price_and_exclusive_frequency_threshold(sales):
    summary_df = summarize_products(sales, more_than=2)
    assert collect_sorted_tuples(summary_df) == [
        ("AZUCAR", 2.5, 5, True),
        ("SAL", None, 2, False),
    ]


def test_daily_price_is_unweighted_mean_of_non_null_prices(sales):
    daily_df = aggregate_daily_sales(sales).filter("line_count = 2")
    assert_same_rows(
        collect_sorted_tuples(daily_df, "quantity", "unit_price", "log_quantity"),
        [(25, 2.75, math.log(26)), (-2, 3.0, None)],
    )


def test_panel_date_range_includes_rare_products_and_ignores_null_products(sales):
    panel_df = build_panel(sales, more_than=2)
    assert_same_rows(
        collect_sorted_tuples(
            panel_df, "sale_date", "quantity", "unit_price", "log_quantity"
        ),
        [
            (day(1), 0, 2.5, 0),
            (day(2), 25, 2.75, math.log(26)),
            (day(3), 0, 2.5, 0),
            (day(4), 3, 2.5, math.log(4)),
            (day(5), -2, 3.0, 0),
            (day(6), 0, 2.5, 0),
        ],
    )


def test_history_profile_reports_panel_dimensions(sales):
    profile_df = profile_history(sales, more_than=2, holdout_days=2)
    assert collect_sorted_tuples(profile_df) == [
        (8, 1, 2, 1, day(1), day(6), 5, day(4), 6)
    ]


@pytest.mark.parametrize("days", [3, 99])
def test_panel_tail_matches_last_days_of_full_panel(sales, days):
    panel_df = build_panel(sales, more_than=1)
    tail_df = build_panel_tail(sales, days, more_than=1).select(*panel_df.columns)
    assert_same_rows(tail_df, panel_df.filter(col("sale_date") > day(6 - days)))


def test_demand_index_is_null_when_net_demand_is_zero(spark):
    demand_df = compute_weekday_season_demand(
        make_panel_df(spark, SAL=[2, -2], TE=[3, 1])
    )
    assert collect_sorted_tuples(
        demand_df, "product", "weekday", "demand_days", "demand_index"
    ) == [
        ("SAL", "Lunes", 1, None),
        ("SAL", "Martes", 0, None),
        ("TE", "Lunes", 1, 1.5),
        ("TE", "Martes", 1, 0.5),
    ]


def compute_expected_features(lag: float, values: list[float]) -> tuple:
    log_lag, *log_values = (
        math.log1p(value) if value > -1 else 0 for value in (lag, *values)
    )
    return (
        lag,
        fmean(values),
        stdev(values),
        log_lag,
        fmean(log_values),
        stdev(log_values),
    )


def test_training_features_include_current_day_and_reset_at_holdout(spark):
    features_df = build_training_features(
        make_panel_df(spark, SAL=[2, 4, 6, -3, 8, 1, 5]), holdout_days=3
    )
    assert_same_rows(
        collect_sorted_tuples(features_df, "sale_date", "split", *HISTORY_FEATURES),
        [
            (day(3), "train", *compute_expected_features(4, [2, 4, 6])),
            (day(4), "train", *compute_expected_features(6, [4, 6, -3])),
            (day(7), "holdout", *compute_expected_features(1, [8, 1, 5])),
        ],
    )


@pytest.mark.parametrize("last_quantity", [8, 800])
def test_leak_free_features_use_only_prior_days_and_span_splits(spark, last_quantity):
    features_df = build_leak_free_features(
        make_panel_df(spark, SAL=[2, 4, 6, -3, last_quantity]), holdout_days=1
    )
    assert_same_rows(
        collect_sorted_tuples(features_df, "sale_date", "split", *HISTORY_FEATURES),
        [
            (day(4), "train", *compute_expected_features(6, [2, 4, 6])),
            (day(5), "holdout", *compute_expected_features(-3, [4, 6, -3])),
        ],
    )


def test_stddev_of_constant_values_is_exactly_zero(spark):
    features_df = build_training_features(
        make_panel_df(spark, SAL=[0.1] * 3), holdout_days=0
    )
    assert collect_sorted_tuples(features_df, "std_3", "log_std_3") == [(0, 0)]


def test_feature_manifest_uses_only_train_rows(spark, any_size):
    # Wednesday 28 and Thursday 29 February are in the train split; Sunday 3 March is held out.
    panel_df = make_panel_df(
        spark, first_day=57, **{product: [1] * 7 for product in ("a", "Ñ", "Z")}
    )
    features_df = build_training_features(panel_df, holdout_days=3).checkpoint()
    manifest_df = build_feature_manifest(filter_train_rows(features_df))

    feature_names = [*NUMERIC_FEATURES, "product_a", "product_Ñ", "weekday_Miércoles"]
    assert collect_sorted_tuples(manifest_df, "feature_no", "feature") == list(
        enumerate(feature_names)
    )
    matrix_df = build_design_matrix(features_df, manifest_df).filter("product != 'a'")
    assert collect_sorted_tuples(
        matrix_df, "product", "sale_date", "active_indicators", "feature_count"
    ) == [
        ("Z", day(59), [9], 10),
        ("Z", day(60), [], 10),
        ("Z", day(63), [], 10),
        ("Ñ", day(59), [8, 9], 10),
        ("Ñ", day(60), [8], 10),
        ("Ñ", day(63), [8], 10),
    ]
