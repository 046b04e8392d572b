"""Fuzz tests comparing the parsers with pure-Python reference implementations on mutated inputs."""

import json
import random
import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql.functions import col

from abasto.functions.parsing import parse_sale_date
from abasto.sources.requests import decode_requests
from abasto.sources.tables import SCHEMAS
from tests.support import frame


def generate_corrupted_texts(
    seed_texts: Sequence[str], fragments: Sequence[str], count: int
) -> list[str]:
    """Generate distinct texts by dropping, replacing, prefixing or suffixing up to three tokens."""
    rng, texts = random.Random(5), set()
    for _ in range(count):
        tokens = re.findall(r'"\w+"|\d+|.', rng.choice(seed_texts))
        for i in rng.sample(range(len(tokens)), rng.randint(1, 3)):
            fragment = rng.choice(fragments)
            tokens[i] = rng.choice(
                ["", fragment, fragment + tokens[i], tokens[i] + fragment]
            )
        texts.add("".join(tokens))
    return sorted(texts)


def reference_parse_date(text: object, pattern: str, date_format: str) -> date | None:
    if not isinstance(text, str) or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        return datetime.strptime(text, date_format).date()
    except ValueError:
        return None


def reference_parse_sale_date(text: str) -> date | None:
    cleaned = text.strip().replace('"', "")
    for pattern, date_format in (
        (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ):
        timestamp_date = reference_parse_date(
            cleaned, rf"{pattern} \d\d:\d\d:\d\d", f"{date_format} %H:%M:%S"
        )
        if (
            parsed := timestamp_date
            or reference_parse_date(cleaned, pattern, date_format)
        ) and 1678 <= parsed.year <= 2261:
            return parsed
    return None


def reference_parse_request(body: str) -> tuple:
    """Return the request's status, plus its days and entries if it is accepted."""

    def drop_null_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if value is not None}

    def is_valid_entry(entry: object) -> bool:
        return isinstance(entry, dict) and type(entry.get("price", 0)) in (int, float)

    try:
        request = json.loads(body, object_hook=drop_null_fields, parse_constant=int)
    except ValueError:
        request = None
    if not isinstance(request, dict):
        return ("not_an_object",)
    if not reference_parse_date(request.get("date"), r"\d{4}-\d\d-\d\d", "%Y-%m-%d"):
        return ("bad_date",)
    days = request.get("days", 1)
    products = request.get("products", [])
    if type(days) is not int or not -(2**31) <= days < 2**31:
        return ("bad_days",)
    if not isinstance(products, list) or not all(map(is_valid_entry, products)):
        return ("bad_products",)
    entries = [
        (entry.get("productName"), float(entry.get("price", 0))) for entry in products
    ]
    return (
        "accepted",
        days,
        [(name if isinstance(name, str) else None, price) for name, price in entries],
    )


def test_parse_sale_date_matches_reference(spark):
    seed_texts = [
        "02/29/2024",
        "1/5/2024",
        "2024-12-31",
        ' "10/31/2023" ',
        "2024-01-05 10:20:30",
    ]
    fragments = [*' \t\n\xa0"/-:.+T0٣', "00", "13", "24", "31", "60", "1677", "2262"]
    texts_df = frame(
        spark,
        zip(generate_corrupted_texts(seed_texts, fragments, 20_000)),
        "text string",
    )
    for text, parsed in texts_df.select("text", parse_sale_date(col("text"))).collect():
        assert parsed == reference_parse_sale_date(text), text


def test_decode_requests_matches_reference(spark):
    entries = [{"productName": "SAL", "price": 4.25}, {"price": 3}, {}]
    request = {"days": 3, "date": "2024-02-29", "season": "verano", "products": entries}
    wrong_type_body = '{"date":"2024-02-29","days":3,"products":7}'
    seed_texts = [json.dumps(request, separators=",:"), wrong_type_body]
    fragments = [
        *'{}[],:"\\ \n\f-.e0',
        "null",
        "true",
        '"7"',
        "1e2",
        "-0",
        "0.1",
        "1" * 12,
        "1" * 45,
        "NaN",
        "{}",
        "[]",
        '""',
        '"days"',
        '"price"',
        '"\\u00d1"',
        '{"a":1,"a":2}',
        "/**/",
        "\ufeff",
    ]
    bodies = generate_corrupted_texts(seed_texts, fragments, 20_000)
    rows = [
        (request_id, datetime(2024, 3, 1), body)
        for request_id, body in enumerate(bodies)
    ]
    for row in decode_requests(
        frame(spark, rows, SCHEMAS["forecast_requests"])
    ).collect():
        expected = reference_parse_request(row.body)
        assert (row.status, row.days, row.entries)[
            : len(expected)
        ] == expected, row.body
