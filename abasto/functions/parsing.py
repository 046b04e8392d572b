"""Lenient parsers for the text fields of a sales export. Unparseable values become null."""

import re
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    when,
)

from abasto.errors import InputError

# Strings that spreadsheets and data tools write in place of a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace characters.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Default date formats of the point-of-sale exports; jobs can override them.
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")

_NUMERIC_CHARS_PATTERN = r"^[0-9.eE+\s-]++\z"
_TIME_OF_DAY_PATTERN = r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
# Matches the years 1678 to 2261. A sale date outside this range is a typo.
_SALE_YEAR_PATTERN = r"226[01]|22[0-5]\d|2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]"
# The regex for each field of a date format.
_DATE_FIELD_PATTERNS = {
    "yyyy": _SALE_YEAR_PATTERN,
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
_FORMAT_TOKEN_PATTERN = re.compile(r"y+|M+|d+|.")


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and null markers with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def trim_whitespace(text: Column) -> Column:
    """Trim Unicode whitespace; the built-in ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``5d``, ``nan`` and ``inf``."""
    number = when(text.rlike(_NUMERIC_CHARS_PATTERN), text).try_cast("double")
    return when(number.between(-sys.float_info.max, sys.float_info.max), number)


def parse_price(text: Column) -> Column:
    """Parse a number with a comma or dot decimal separator; thousands separators are unsupported."""
    return parse_number(replace(text, lit(","), lit(".")))


def parse_sale_date(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date with the first matching format, allowing whitespace, quotes and a time."""
    fallbacks = (
        parse_date_with_format(text, date_format, allow_time=True)
        for date_format in layouts
    )
    return coalesce(_parse_padded_date(text, layouts[0]), *fallbacks)


def parse_date_with_format(
    text: Column, date_format: str, allow_time: bool = False
) -> Column:
    """Parse a date in the given format, ignoring surrounding whitespace and any double quotes.

    The format needs ``yyyy``, ``MM`` and ``dd`` once each; use ``M`` or ``d`` to allow one digit.
    """
    tokens = _tokenize_date_format(date_format)
    fields = [token[0] for token in tokens if token in _DATE_FIELD_PATTERNS]
    pattern = (
        rf"^{_build_date_regex(tokens)}{_TIME_OF_DAY_PATTERN if allow_time else ''}\z"
    )
    replacement = "-".join(f"${fields.index(field) + 1}" for field in "yMd")
    stripped = replace(trim_whitespace(text), lit('"'))
    return _cast_date_if(
        stripped.rlike(pattern), regexp_replace(stripped, pattern, replacement)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def _parse_padded_date(text: Column, date_format: str) -> Column:
    """Parse a plain zero-padded date, the common case, much faster than ``parse_date_with_format``."""
    tokens = [
        token * 2 if token in ("M", "d") else token
        for token in _tokenize_date_format(date_format)
    ]
    padded_format = "".join(tokens)
    fields = (
        text.substr(padded_format.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    )
    return _cast_date_if(
        text.rlike(rf"^{_build_date_regex(tokens)}\z"), concat_ws("-", *fields)
    )


def _tokenize_date_format(date_format: str) -> list[str]:
    tokens = _FORMAT_TOKEN_PATTERN.findall(date_format)
    fields = [token for token in tokens if token.isalpha()]
    if (
        sorted(token[0] for token in fields) != sorted("yMd")
        or set(fields) - _DATE_FIELD_PATTERNS.keys()
    ):
        raise InputError(
            f"A date layout has yyyy, M or MM, and d or dd once each: {date_format!r}"
        )
    return tokens


def _build_date_regex(tokens: list[str]) -> str:
    patterns = (
        f"({_DATE_FIELD_PATTERNS[token]})" if token.isalpha() else re.escape(token)
        for token in tokens
    )
    return "".join(patterns)


def _cast_date_if(is_match: Column, year_month_day: Column) -> Column:
    """Cast only matching strings, because a failed cast raises and catches a costly exception."""
    return when(is_match, year_month_day).try_cast("date")
