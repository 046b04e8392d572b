"""Incrementally updated tables match a full rebuild."""

from datetime import date

import pytest

from abasto.operators.panel import build_panel
from abasto.plans import incremental
from abasto.plans.incremental import CURRENT_FORECASTS
from abasto.sources import files
from abasto.sources.tables import SALES_SCHEMA
from tests.support import assert_same_rows, fail, frame, collect_sorted_tuples


def sales(spark, *lines: tuple):
    rows = [(product, 1.0, price, date(2024, 1, day)) for product, day, price in lines]
    return frame(spark, rows, SALES_SCHEMA)


def test_merge_sales_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    initial_df = sales(spark, ("SAL", 1, 2.0), ("SAL", 1, 2.0), ("SAL", 2, None))
    late_df = sales(spark, ("SAL", 1, 5.0), ("SAL", 3, 1.0), (None, 3, 1.0))
    incremental.merge_sales(initial_df, path, "monday")
    rows_before = collect_sorted_tuples(incremental.read_daily_sales(spark, path))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", fail)
        incremental.merge_sales(late_df, path, "tuesday")
    assert (
        collect_sorted_tuples(incremental.read_daily_sales(spark, path)) == rows_before
    )

    for load_df, load_id in (
        (late_df, "tuesday"),
        (late_df, "tuesday"),
        (initial_df, "monday"),
    ):
        incremental.merge_sales(load_df, path, load_id)
    assert collect_sorted_tuples(incremental.read_daily_sales(spark, path)) == [
        ("SAL", date(2024, 1, 1), 3, 3.0, 3.0, "updated"),
        ("SAL", date(2024, 1, 2), 1, 1.0, None, "unchanged"),
        ("SAL", date(2024, 1, 3), 1, 1.0, 1.0, "inserted"),
    ]


def test_refresh_panel_upserts_only_affected_rows(spark, tmp_path):
    # Each load with its expected change per day: "i" inserted, "u" updated, "." unchanged.
    loads = [
        ([], {}),
        ([("SAL", 3, 2.0), ("SAL", 5, 3.0), ("TE", 4, None)], {"SAL": "iii"}),
        ([("RARO", 2, 1.0), ("OTRO", 6, 1.0)], {"SAL": "i...i"}),
        ([("TE", 6, None)], {"SAL": ".....", "TE": "iiiii"}),
        ([("SAL", 5, 3.0)], {"SAL": "u.uuu", "TE": "....."}),
        ([("TE", 2, 7.0), ("SAL", 4, None)], {"SAL": "..u..", "TE": "uuuuu"}),
    ]
    change_codes = {"inserted": "i", "updated": "u", "unchanged": "."}
    loaded_lines = []
    for load_id, (lines, expected) in enumerate(loads):
        loaded_lines += lines
        for _ in range(2):
            incremental.refresh_panel(
                sales(spark, *lines), str(tmp_path), str(load_id), more_than=1
            )

        panel_df = incremental.read_panel(spark, str(tmp_path))
        assert_same_rows(
            panel_df.drop("change_kind"),
            build_panel(sales(spark, *loaded_lines), more_than=1),
        )
        changes = dict.fromkeys(expected, "")
        for product, _, change_kind in collect_sorted_tuples(
            panel_df, "product", "sale_date", "change_kind"
        ):
            changes[product] += change_codes[change_kind]
        assert changes == expected
