"""End-to-end query tests on small synthetic tables, with hand-computed expected results."""

from datetime import date, datetime, timedelta
from math import log, sqrt

import pyarrow.parquet as pq
import pytest

from abasto.operators.forecasting import forecast_demand_intervals
from abasto.queries import evaluation, forecasts, inputs, orders
from abasto.sources.tables import SALES_SCHEMA, SCHEMAS, get_table_path
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    frame,
    collect_sorted_tuples,
)

# Wednesday 28 February 2024. Autumn begins two days later.
LAST_DAY = date(2024, 2, 28)


def day(days_ago: int) -> date:
    return LAST_DAY - timedelta(days_ago)


def make_stump(
    feature: str, threshold: float, yes_value: float, no_value: float
) -> list[dict]:
    split = {"feature": feature, "threshold": threshold, "yes_node": 1, "no_node": 2}
    leaves = [
        {"node_id": 1, "leaf_value": yes_value},
        {"node_id": 2, "leaf_value": no_value},
    ]
    return [{"node_id": 0, "missing_node": 1, **split}, *leaves]


# Each feature contributes to a different decimal digit of the score.
TREES = [
    make_stump("unit_price", 2.0, 2, 1),
    make_stump("lag_1", 100.0, 0, 10),
    make_stump("product_SAL", 0.5, 0, 100),
    make_stump("weekday_Viernes", 0.5, 0, 0.5),
    make_stump("season_otoño", 0.5, 0, 0.04),
]
# SAL sells 280 units at its modal price of 2 on day 1 of 11, 6 on day 9 and 3 on day 11.
SALES = [("SAL", 1, 2, day(10))] * 280 + [("SAL", 6, 2, day(2)), ("SAL", 3, 1, day(0))]
SALES += [("TE", 1, 5, day(5))]
REQUEST = """{"date": "2024-03-07", "season": "verano", "products": [
    {"productName": "SAL X 2 KG"}, {"productName": "SAL", "price": 0},
    {"productName": "SAL", "price": -3}, {"productName": "SAL", "price": 9},
    {"productName": "TE"}]}"""
EARLY_REQUEST = """{"date": "2024-02-20", "days": 2,
    "products": [{"productName": "SAL", "price": 0}]}"""

TABLES = {
    "model_trees": enumerate(TREES),
    "sales_history": [(*line, LAST_DAY) for line in SALES],
    "products": enumerate(["SAL", "SAL", "SAL X 2 KG", "TE", "PAN", None]),
    "order_headers": [
        (days_ago, datetime(2024, 1, 4 - days_ago)) for days_ago in range(4)
    ],
    # SAL: 276 zero-quantity lines on 1 January, 3 units on the 2nd, 6 on the 4th. TE: one line.
    "order_details": [(n, 3, 0, 0) for n in range(276)]
    + [(276, 2, 1, 3), (277, 0, 0, 6), (278, 0, 3, 7)],
    "forecast_requests": [
        (1, datetime(2024, 3, 7), REQUEST),
        (2, datetime(2024, 3, 7), EARLY_REQUEST),
    ],
    "past_predictions": [
        (1, "SAL", day(days_ago), *quantities)
        for days_ago, quantities in enumerate(
            [(5, 5.4), (0, -2), (10, 12), (2, 5), (0, 20), (None, 1)]
        )
    ]
    * 2,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("worked"))
    for name, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), get_table_path(path, name)
        )
    return path


def test_catalog_forecast(spark, folder):
    rows = collect_sorted_tuples(forecasts.catalog_forecast(spark, folder))
    assert rows[:3] == [
        ("SAL", 1, date(2024, 2, 29), 101.0),
        ("SAL", 2, date(2024, 3, 1), 111.54),
        ("SAL", 3, date(2024, 3, 2), 111.04),
    ]
    assert (len(rows), rows[-1]) == (30, ("SAL", 30, date(2024, 3, 29), 111.54))


def test_non_positive_price_falls_back_to_daily_price(spark, folder):
    forecast_df = forecasts.forecast_requests_as_trained(spark, folder)
    assert collect_sorted_tuples(
        forecast_df, "request_id", "entry_no", "forecast_date", "predicted_quantity"
    ) == [
        (1, 0, date(2024, 3, 8), 102.5),
        (1, 1, date(2024, 3, 8), 102.5),
        (1, 2, date(2024, 3, 8), 102.5),
        (1, 3, date(2024, 3, 8), 101.5),
        (2, 0, date(2024, 2, 21), 101.0),
        (2, 0, date(2024, 2, 22), 111.0),
    ]


def test_weekly_demand_ranges(spark, folder):
    # The panel contains two full 7-day windows. Both are forecast at 767.5; actuals are 6 and 9.
    expected = [("SAL", 767.74, 2, 767.74 - 761.5, 767.74 - 758.5)]
    assert_same_rows(
        collect_sorted_tuples(forecasts.weekly_demand_ranges(spark, folder)), expected
    )


def test_demand_interval_is_null_without_full_week_of_history(spark, folder):
    sales_df = frame(spark, [("TE", 1, 5, day(4)), ("TE", 1, 5, day(0))], SALES_SCHEMA)
    intervals_df = forecast_demand_intervals(
        inputs.load_stored_model(spark, folder), sales_df, more_than=1
    )
    assert collect_sorted_tuples(intervals_df) == [("TE", 7.74, 0, None, None)]


def test_price_scenarios(spark, folder):
    rows = collect_sorted_tuples(forecasts.price_scenarios(spark, folder))
    assert_same_rows(
        rows[:6],
        [
            ("SAL", 80, 1.6, 14.0, 22.4),
            ("SAL", 90, 1.8, 14.0, 25.2),
            ("SAL", 100, 2.0, 7.0, 14.0),
            ("SAL", 110, 2.2, 7.0, 15.4),
            ("SAL", 120, 2.4, 7.0, 16.8),
            ("TE", 80, 4.0, 7.0, 28.0),
        ],
    )
    assert len(rows) == 10


def test_score_holdout(spark, folder):
    rows = collect_sorted_tuples(forecasts.score_holdout(spark, folder).drop("product"))
    assert [row[0] for row in rows] == [day(days_ago) for days_ago in range(8, -1, -1)]
    assert rows[3] == (date(2024, 2, 23), 0.0, 101.5, 102.0, 102.0)
    assert rows[-3:] == [
        (day(2), 6.0, 101.0, 101.0, 95.0),
        (day(1), 0.0, 101.0, 101.0, 101.0),
        (day(0), 3.0, 102.0, 102.0, 99.0),
    ]


def test_order_panel_features(spark, folder):
    logs = log(4), log(7)
    log_std = sqrt((logs[0] ** 2 + logs[1] ** 2 - logs[0] * logs[1]) / 3)
    assert_same_rows(
        collect_sorted_tuples(orders.order_panel_features(spark, folder)),
        [
            (
                "SAL",
                date(2024, 1, 3),
                0,
                3,
                1,
                sqrt(3),
                log(4),
                log(4) / 3,
                log(4) / sqrt(3),
            ),
            ("SAL", date(2024, 1, 4), 6, 0, 3, 3, 0, log(28) / 3, log_std),
        ],
    )


def test_training_serving_skew(spark, folder):
    stats = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(orders.training_serving_skew(spark, folder))
    }
    assert len(stats) == 18
    # SAL's latest quantities are 0, 3 and 6; TE's only one is 7. No day is old enough to train on.
    assert stats["training", "lag_1"] == (0, 0, None, None, None, None)
    assert stats["one_step", "lag_1"] == (2, 1, 3, 0, 3, 3)
    assert stats["one_step", "std_3"] == (2, 0, 1.5, 1.5, 0, 3)
    assert stats["recursive", "lag_1"] == (2, 0, 6.5, 0.5, 6, 7)
    assert stats["recursive", "std_3"] == pytest.approx(
        (2, 0, sqrt(1.5), sqrt(1.5), 0, sqrt(6))
    )
    assert stats["recursive", "log_mean_3"][4:] == pytest.approx((log(4), log(8)))


def test_catalog_name_coverage(spark, folder):
    assert collect_sorted_tuples(orders.catalog_name_coverage(spark, folder)) == [
        ("PAN", 1, "PAN", 0, 0, "unknown"),
        ("SAL", 2, "SAL", 282, 282, "modelled"),
        ("SAL X 2 KG", 1, "SAL", 0, 282, "modelled_as_base"),
        ("TE", 1, "TE", 1, 1, "too_few_lines"),
    ]


def test_error_class_summary(spark, folder):
    # The errors are 0, 0, 2, 3 and 20, so the threshold is 3 + 0.8 * 17.
    assert_same_rows(
        collect_sorted_tuples(evaluation.error_class_summary(spark, folder)),
        [
            (1, "Dentro del margen de ±1 unidad", 2, 0.4, 0, 16.6),
            (1, "Mala predicción (Error Relativo Alto)", 1, 0.2, 3, 16.6),
            (1, "Outlier por cantidad extrema", 1, 0.2, 20, 16.6),
            (1, "Predicción aceptable", 1, 0.2, 2, 16.6),
        ],
    )
