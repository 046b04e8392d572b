"""Tests for prediction errors, error classes and accuracy (hand-computed), and sketch bounds."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from abasto.operators import evaluation, sketches
from abasto.queries import (
    cleaning_sql,
    demand_sql,
    estimates,
    estimates_sql,
    evaluation_sql,
)
from abasto.sources.tables import SALES_SCHEMA
from tests.support import get_data_dir, frame, run_sql, collect_sorted_tuples


def make_errors_df(spark, **pairs_by_product: list[tuple | None]):
    """Build errors from each product's daily (quantity, prediction) pairs; None skips a day."""
    rows = [
        (product, date(2024, 1, day), *pair)
        for product, pairs in pairs_by_product.items()
        for day, pair in enumerate(pairs, 1)
        if pair
    ]
    schema = "product string, sale_date date, quantity double, prediction double"
    return evaluation.get_valid_predictions(frame(spark, rows * 2, schema))


@pytest.fixture(scope="module")
def errors(spark):
    pairs = [
        (0, -0.7),
        (3, 2.5),
        (10, 11.5),
        (4, 6.2),
        (0, 1.5),
        (30, 10),
        (None, 1),
        (1, None),
    ]
    return make_errors_df(spark, SAL=pairs)


def test_assigns_first_matching_error_class(errors):
    classified = evaluation.classify_errors(errors).orderBy("sale_date").collect()
    assert classified[0].error_threshold == 15.5
    assert [
        (row.predicted_units, row.abs_error, row.error_class) for row in classified
    ] == [
        (0, 0, "Dentro del margen de ±1 unidad"),
        (2, 1, "Dentro del margen de ±1 unidad"),
        (12, 2, "Predicción aceptable"),
        (6, 2, "Predicción aceptable"),
        (2, 2, "Mala predicción (Error Relativo Alto)"),
        (10, 20, "Outlier por cantidad extrema"),
    ]


def test_accuracy_metrics_use_rounded_predictions(errors):
    [metrics] = collect_sorted_tuples(evaluation.compute_accuracy_metrics(errors))
    assert metrics == pytest.approx((6, 0.371226, 4.5, 66.363636), abs=1e-6)


def test_constant_demand_r2_is_one_or_zero_and_ties_rank_by_name(spark):
    errors_df = make_errors_df(
        spark, b=[(0.1, 1)] * 3, a=[(0.1, 1)] * 3, C=[(2, 2.2)] * 2
    )
    ranked_df = evaluation.compute_product_accuracy(errors_df)
    assert collect_sorted_tuples(ranked_df, "worst_rank", "product", "r2") == [
        (1, "a", 0),
        (2, "b", 0),
        (3, "C", 1),
    ]


def test_naive_baseline_requires_previous_calendar_day(spark):
    errors_df = make_errors_df(
        spark, SAL=[(2, 9), (6, 5), None, (7, 0)], TE=[(1, 1), (3, 1)]
    )
    assert collect_sorted_tuples(evaluation.compare_to_naive_baseline(errors_df)) == [
        (2, 1.5, 3.0, 0.5, 2, 1)
    ]


def assert_quantile_within_tolerance(
    values: list[float], estimate: float, quantile: float
) -> None:
    assert np.less(values, estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert np.less_equal(values, estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_iqr_fences_within_tolerance(spark):
    data_dir = get_data_dir("sf0.01")
    packs = [row["packs"] for row in run_sql(cleaning_sql.NORMALIZED_PACKS, data_dir)]
    [fences] = estimates.approx_quantity_fences(spark, data_dir).collect()
    assert fences.line_count == len(packs)
    assert_quantile_within_tolerance(packs, fences.q1, 0.25)
    assert_quantile_within_tolerance(packs, fences.q3, 0.75)
    assert fences.upper_fence == fences.q3 + 1.5 * (fences.q3 - fences.q1)


def test_approx_error_thresholds_within_tolerance(spark):
    data_dir = get_data_dir("sf0.01")
    error_rows = run_sql(evaluation_sql.LOGGED_ERRORS, data_dir)
    runs = estimates.approx_error_threshold(spark, data_dir).collect()
    assert {run.run_id: run.row_count for run in runs} == Counter(
        row["run_id"] for row in error_rows
    )
    for run in runs:
        abs_errors = [
            row["abs_error"] for row in error_rows if row["run_id"] == run.run_id
        ]
        assert_quantile_within_tolerance(abs_errors, run.error_threshold, 0.95)


def test_approx_distinct_products_within_tolerance(spark):
    data_dir = get_data_dir("sf0.1")
    assert collect_sorted_tuples(
        estimates.approx_distinct_products(spark, data_dir)
    ) == [
        (
            row["sale_period"],
            row["line_count"],
            pytest.approx(row["product_count"], rel=0.05),
        )
        for row in run_sql(estimates_sql.PRODUCTS_PER_PERIOD, data_dir)
    ]


def test_approx_frequent_products_within_tolerance(spark):
    data_dir = get_data_dir("sf0.1")
    summary = run_sql(demand_sql.PRODUCT_SUMMARY, data_dir)
    total = sum(row["line_count"] for row in summary)
    approx_counts = dict(
        collect_sorted_tuples(
            estimates.approx_busiest_products(spark, data_dir).drop("total_lines")
        )
    )
    for row in summary:
        if row["product"] in approx_counts:
            assert row["line_count"] >= 0.001 * total
            assert approx_counts[row["product"]] == pytest.approx(
                row["line_count"], abs=0.001 * total
            )
        else:
            assert row["line_count"] <= 0.002 * total


def test_approx_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    product = (
        when(row_id % 3 == 0, "a third")
        .when(row_id % 480 == 1, "just over")
        .when(row_id % 1020 == 2, "just under")
        .otherwise(row_id.cast("string"))
    )
    sales = spark.range(600_000).select(product.alias("product"))
    assert collect_sorted_tuples(sketches.approx_frequent_products(sales)) == [
        ("a third", pytest.approx(200_000, abs=600), 600_000),
        ("just over", pytest.approx(1_250, abs=600), 600_000),
    ]


def test_sketches_handle_empty_input(spark):
    sales = frame(spark, [], SALES_SCHEMA)
    assert collect_sorted_tuples(sketches.approx_distinct_products(sales)) == [
        ("all", 0, 0)
    ]
    assert sketches.approx_frequent_products(sales).isEmpty()
