"""Tests for per-file date format detection, using synthetic valid and malformed strings."""

from datetime import date

from abasto.operators.date_layouts import detect_date_formats
from abasto.sources.outputs import resolve_input_path
from tests.support import frame, collect_sorted_tuples

DATE_STRINGS_BY_FILE = [
    ["03/04/2024", "13/04/2024"],
    [None, "31/02/2024", "01/01/1500", ' "13/4/2024"\t', "03/04/2024"],
    ["2024/1/2", "2024-01-02", "2024/01/02 10:00:00"],
    ["ayer"],
]


def make_records_df(spark):
    rows = [
        (file_id, *record)
        for file_id, texts in enumerate(DATE_STRINGS_BY_FILE)
        for record in enumerate(texts, 1)
    ]
    return frame(spark, rows[::-1], "file_id bigint, record_no int, date_text string")


def test_candidate_format_order_resolves_ambiguous_dates(spark):
    parsed_df = detect_date_formats(
        make_records_df(spark), "date_text", ["dd/MM/yyyy", "MM/dd/yyyy"]
    )
    assert collect_sorted_tuples(
        parsed_df.filter("file_id = 0"), "layout", "sale_date"
    ) == [
        ("dd/MM/yyyy", date(2024, 4, 3)),
        ("dd/MM/yyyy", date(2024, 4, 13)),
    ]
