"""Tests for decoding forecast requests. All bodies, including malformed ones, are synthetic."""

import json
from datetime import date, datetime

import pytest
from abasto.sources.outputs import resolve_input_path
from abasto.sources.requests import (
    audit_requests,
    decode_requests,
    read_forecast_requests,
    explode_request_products,
)
from abasto.sources.tables import SCHEMAS
from tests.support import frame, session_settings, collect_sorted_tuples

REQUEST_DATE = date(2024, 2, 27)


def make_request_body(fields: str = '"other": 1') -> str:
    return f'{{"date": "{REQUEST_DATE}", {fields}}}'


def requests(spark, *bodies):
    rows = [
        (request_id, datetime(2024, 3, 1), body)
        for request_id, body in enumerate(bodies)
    ]
    return frame(spark, rows, SCHEMAS["forecast_requests"])


BODIES_BY_STATUS = {
    "not_an_object": [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{make_request_body()}]",
        make_request_body()[:-1],
        f"{make_request_body()} x",
        f"{make_request_body()}]",
        f"{make_request_body()},{make_request_body()}",
        make_request_body() * 2,
        make_request_body('"days": 1,'),
        make_request_body("'days': 1"),
        make_request_body('"days": NaN'),
        make_request_body('"days": 07'),
        make_request_body('"other": "a\nb"'),
        make_request_body('"a": "\\q"'),
    ],
    "bad_date": [
        "{}",
        '{"date": null}',
        '{"Date": "2024-02-27"}',
        '{"date": 20240227}',
        '{"date": "mañana"}',
        '{"date": ["2024-02-27"]}',
        '{"date": "2024-02-30", "days": "x"}',
    ],
    "bad_days": [
        make_request_body(f'"days": {days}, "products": 1')
        for days in ('"3"', "3.0", "3e0", "2147483648", "1" * 30, "true", "[3]", '""')
    ],
    "bad_products": [
        make_request_body(f'"products": {products}')
        for products in (
            '"todos"',
            '""',
            "{}",
            "0",
            "[1]",
            "[null]",
            "[[]]",
            '[""]',
            '[{}, {"price": "2"}]',
            '[{"price": true}]',
            '[{"price": {}}]',
        )
    ],
    "accepted": [
        f"\n {make_request_body()}\t\r\n",
        make_request_body('"days": -2147483648, "products": []'),
        make_request_body('"days": 2147483647'),
        make_request_body('"days": null, "products": null, "season": null'),
        make_request_body('"Days": "x", "origin": {"days": "x", "products": 1}'),
        make_request_body(
            '"products": [{}, {"price": null}, {"price": 1e3, "Price": "x", "productName": []}]'
        ),
        make_request_body('"_corrupt_record": "x", "corrupt": "x", "_days": "x"'),
        '{"d\\u0061te": "2024\\u002d02-27"}',
    ],
}


@pytest.mark.parametrize("status", BODIES_BY_STATUS)
def test_decode_requests_assigns_first_matching_status(spark, status):
    decoded_df = decode_requests(requests(spark, *BODIES_BY_STATUS[status]))
    assert dict(collect_sorted_tuples(decoded_df, "body", "status")) == dict.fromkeys(
        BODIES_BY_STATUS[status], status
    )


def test_entries_preserve_order_and_use_defaults(spark):
    products_json = '[{"productName": "T\\u00c9 \\"A\\"", "price": 0.1}, {"productName": 7}, {"price": 2}]'
    bodies = make_request_body(f'"products": {products_json}'), make_request_body(
        '"days": 0, "season": "x", "products": [{}]'
    )
    entries_df = explode_request_products(decode_requests(requests(spark, *bodies)))
    assert collect_sorted_tuples(entries_df.drop("received_at")) == [
        (0, 0, REQUEST_DATE, 1, None, 'TÉ "A"', 0.1),
        (0, 1, REQUEST_DATE, 1, None, None, 0.0),
        (0, 2, REQUEST_DATE, 1, None, None, 2.0),
        (1, 0, REQUEST_DATE, 0, "x", None, 0.0),
    ]


@pytest.mark.parametrize("setting", ["true", "false"])
def test_wrong_type_field_allows_duplicate_keys_regardless_of_session_config(
    spark, setting
):
    duplicate_keys_json = '{"a": 1, "a": 2}'
    body = make_request_body(
        f'"season": {duplicate_keys_json}, "products": [{{"productName": {duplicate_keys_json}, "price": 1e1}}]'
    )
    config_keys = ["variant.allowDuplicateKeys"]
    config_keys += ["json.enablePartialResults", "json.enableExactStringParsing"]
    with session_settings(spark, {f"spark.sql.{key}": setting for key in config_keys}):
        entries_df = explode_request_products(decode_requests(requests(spark, body)))
        assert collect_sorted_tuples(entries_df, "season", "product_name", "price") == [
            (None, None, 10.0)
        ]


def test_json_like_product_names_are_preserved_as_strings(spark):
    names = ["", "_", "7", "null", '{"a": 1}', "\\", '\\"' * 50_000]
    body = json.dumps(
        {
            "date": str(REQUEST_DATE),
            "products": [{"productName": name} for name in names],
        }
    )
    entries_df = explode_request_products(decode_requests(requests(spark, body)))
    assert collect_sorted_tuples(entries_df, "entry_no", "product_name") == list(
        enumerate(names)
    )


def test_audit_deduplicates_retries_and_counts_deliveries(spark):
    requests_df = requests(
        spark, make_request_body('"products": [{}, {}]'), make_request_body(), None
    )
    audit_df = audit_requests(requests_df.union(requests_df))
    assert collect_sorted_tuples(audit_df.drop("received_at")) == [
        (0, 2, "accepted", 2),
        (1, 2, "accepted", 0),
        (2, 2, "not_an_object", None),
    ]


def test_reads_one_request_per_file(spark, tmp_path):
    for filename in ("17.json", "a.json", "b.json"):
        (tmp_path / filename).write_text(make_request_body('\n"days": 2\n'))
    decoded_df = decode_requests(read_forecast_requests(spark, str(tmp_path)))
    assert collect_sorted_tuples(decoded_df, "days") == [(2,)] * 3
    assert (17,) in collect_sorted_tuples(decoded_df, "request_id")
