"""Tests for parsing numbers, dates and pack clauses. The malformed inputs are synthetic."""

import math
import re
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from abasto.errors import InputError
from abasto.functions.calendar import date_range, season_label, weekday_label
from abasto.functions.numeric import round_forecast, round_to_units
from abasto.functions.parsing import (
    null_if_missing,
    parse_iso_date,
    parse_number,
    parse_price,
    parse_sale_date,
)
from tests.support import frame


def assert_parses_cases(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    df = frame(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


def test_null_if_missing_requires_exact_marker_match(spark):
    cases = {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        None: None,
        " ": " ",
        "na": "na",
        "NA ": "NA ",
    }
    assert_parses_cases(spark, null_if_missing, cases)


def test_parse_number(spark):
    valid = {
        "5": 5,
        " -2.5\t": -2.5,
        "+.5": 0.5,
        "5.": 5,
        "1E+2": 100,
        "1e-400": 0,
        "\v7\f": 7,
    }
    invalid = [
        None,
        "",
        "2,5",
        "5d",
        "5f",
        "nan",
        "Infinity",
        "1e400",
        "0x1p3",
        "1_0",
        "5\xa0",
        "\x015",
    ]
    assert_parses_cases(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_number_matches_grammar_for_all_short_strings(spark):
    grammar = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("1.e+- ", repeat=length)
    ]
    valid = {text: float(text) for text in texts if grammar.fullmatch(text)}
    assert_parses_cases(spark, parse_number, dict.fromkeys(texts) | valid)


def test_parse_price_accepts_decimal_comma_and_rejects_thousands_separator(spark):
    assert_parses_cases(
        spark, parse_price, {"12,5": 12.5, "12.5": 12.5, "1.234,50": None, "$ 3": None}
    )


def test_parse_sale_date(spark):
    valid = [
        "01/05/2024",
        "1/5/2024",
        "2024-01-05",
        ' "01/05/2024" ',
        "\t1/5/2024\xa0",
        '1"/5/2024',
        "01/05/2024 23:59:59",
        "2024-01-05 00:00:00",
        "01/05/2024\n",
    ]
    invalid = [
        None,
        "",
        "13/01/2024",
        "02/30/2024",
        "00/10/2024",
        "2024-1-5",
        "1/5/24",
        "45296",
        "2024",
        '" 1/5/2024"',
        "2024-01-05T10:00:00",
        "1/5/2024 24:00:00",
        "1/5/2024 aprox",
        "12/31/1677",
        "01/01/2262",
    ]
    boundary_cases = {"01/01/1678": date(1678, 1, 1), "2261-12-31": date(2261, 12, 31)}
    cases = (
        dict.fromkeys(valid, date(2024, 1, 5)) | dict.fromkeys(invalid) | boundary_cases
    )
    assert_parses_cases(spark, parse_sale_date, cases)


@pytest.mark.parametrize("spelling", ["07/04/{:04}", "7/4/{:04}", "{:04}-07-04"])
def test_parse_sale_date_accepts_only_years_in_range(spark, spelling):
    dates_by_year = {year: date(year, 7, 4) for year in range(1678, 2262)}
    assert_parses_cases(
        spark,
        parse_sale_date,
        {spelling.format(year): dates_by_year.get(year) for year in range(10_000)},
    )


def test_parse_iso_date_is_strict(spark):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02",
        "0000-01-01",
    ]
    assert_parses_cases(
        spark,
        parse_iso_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_calendar_labels_over_a_leap_year(spark):
    weekdays = [
        "Lunes",
        "Martes",
        "Miércoles",
        "Jueves",
        "Viernes",
        "Sábado",
        "Domingo",
    ]
    seasons = (
        ["verano"] * 2
        + ["otoño"] * 3
        + ["invierno"] * 3
        + ["primavera"] * 3
        + ["verano"]
    )
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(366)]
    assert_parses_cases(
        spark, weekday_label, {day: weekdays[day.weekday()] for day in days}, "date"
    )
    assert_parses_cases(
        spark, season_label, {day: seasons[day.month - 1] for day in days}, "date"
    )


def test_season_label_accepts_custom_labels(spark):
    northern_seasons = ["winter", "spring", "summer", "autumn"]
    assert_parses_cases(
        spark,
        lambda day: season_label(day, northern_seasons),
        {date(2024, 12, 1): "winter"},
        "date",
    )


def test_date_range_is_empty_when_start_is_null_or_after_end(spark):
    end_date = date(2024, 1, 1)
    cases = {end_date: [end_date], date(2024, 1, 2): [], None: []}
    assert_parses_cases(
        spark, lambda start_date: date_range(start_date, lit(end_date)), cases, "date"
    )


@pytest.mark.parametrize(
    ("rounding", "cases"),
    [
        (
            round_to_units,
            {-0.7: 0, 0.5: 0, 1.5: 2, 2.5: 2, math.nextafter(2.5, 3): 3, None: None},
        ),
        (
            round_forecast,
            {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, 0.545: 0.55, -1.239: -1.24},
        ),
    ],
)
def test_rounds_half_to_even(spark, rounding, cases):
    assert_parses_cases(spark, rounding, cases, "double")


def test_parse_sale_date_uses_first_format_that_yields_valid_date(spark):
    cases = {
        "03/04/2024": date(2024, 4, 3),
        "4/13/2024 08:00:00": date(2024, 4, 13),
        ' "2024.01.02"': date(2024, 1, 2),
        "2024.1.2": None,
        "2024-01-02": None,
    }
    assert_parses_cases(
        spark,
        lambda text: parse_sale_date(text, ["d/M/yyyy", "M/d/yyyy", "yyyy.MM.dd"]),
        cases,
    )


@pytest.mark.parametrize(
    "layout", ["yy/M/d", "MM/yyyy", "d/M/yyyy/d", "d MMM yyyy", "d/M/yyyy H"]
)
def test_parse_sale_date_rejects_unsupported_format(spark, layout):
    with pytest.raises(InputError, match="A date layout has"):
        parse_sale_date(lit(""), [layout])
