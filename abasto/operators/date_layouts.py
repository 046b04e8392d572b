"""Date format detection and parsing for each export file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    when,
)

from abasto.functions.parsing import parse_date_with_format
from abasto.operators.skew import join_lookup

# In priority order: an ambiguous date such as 03/04/2024 is parsed as month-first.
CANDIDATE_DATE_FORMATS = (
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
)


def detect_date_formats(
    records: DataFrame, column: str, formats: Sequence[str] = CANDIDATE_DATE_FORMATS
) -> DataFrame:
    """Add the detected date format (``layout``) and the parsed ``sale_date`` to each record.

    A file's format is the first one that matches its first parseable value in ``column``. All of
    the file's values are parsed with that format only; single-digit months and days are accepted.
    ``records`` must have ``file_id`` and ``record_no`` columns. It is scanned twice, so it should
    be a stored table or a checkpoint.
    """
    parsed_dates = [
        parse_date_with_format(col(column), fmt.replace("MM", "M").replace("dd", "d"))
        for fmt in formats
    ]
    first_match = coalesce(
        *(when(date.isNotNull(), i) for i, date in enumerate(parsed_dates))
    )
    file_formats = (
        records.select("file_id", "record_no", first_match.alias("fitting"))
        .groupBy("file_id")
        .agg(
            expr(
                "min_by(fitting, record_no) filter (where fitting is not null) layout_no"
            )
        )
    )
    date_cases = (
        when(col("layout_no") == i, date) for i, date in enumerate(parsed_dates)
    )
    return join_lookup(records, file_formats, ["file_id"], "left").select(
        *records.columns,
        get(lit(list(formats)), "layout_no").alias("layout"),
        coalesce(*date_cases).alias("sale_date"),
    )


def summarize_date_formats(parsed_df: DataFrame, column: str) -> DataFrame:
    """Return each file's date format and its counts of records, missing and unparseable dates."""
    return parsed_df.groupBy("file_id", "layout").agg(
        count("*").alias("record_count"),
        count_if(isnull(column)).alias("absent_dates"),
        (count(column) - count("sale_date")).alias("unread_dates"),
    )
