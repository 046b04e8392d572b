"""Read and parse JSON forecast requests, and write forecasts as JSON.

Example request: ``{"days": 3, "date": "2025-01-20", "season": "verano", "products":
[{"productName": "SAL", "price": 4.2}]}``. Only ``date`` is required: ``days`` defaults to 1,
``products`` to an empty list and ``price`` to 0. Null fields are treated as missing, and unknown
fields are ignored.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    exists,
    from_json,
    isnull,
    json_array_length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from abasto.errors import InputError
from abasto.functions.parsing import parse_iso_date
from abasto.operators.frames import require_columns, with_columns_once
from abasto.operators.skew import one_row_per_key

STATUS_ACCEPTED = "accepted"

REQUEST_COLUMNS = ("request_id", "received_at", "body")

# Every JSON string, including keys, is prefixed with an underscore before parsing. Fields of any
# type can then be read as strings while still distinguishing a quoted "7" from the number 7.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# The product list has a separate schema to distinguish a type mismatch in it from malformed JSON.
REQUEST_HEADER_SCHEMA = "_days string, _date string, _season string, corrupt string"
PRODUCT_LIST_SCHEMA = (
    "_products array<struct<_productName string, _price string>>, corrupt string"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_forecast_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read requests from a directory containing one JSON body per file.

    A numeric file name such as ``17.json`` supplies the request ID. Other files use a path hash.
    """
    try:
        raw_df = spark.read.text(path, wholetext=True)
    except AnalysisException as error:
        raise InputError(f"No forecast requests at {path}") from error
    file_id = regexp_extract("_metadata.file_name", r"^([1-9]\d*)\.json$", 1).try_cast(
        "bigint"
    )
    return raw_df.select(
        coalesce(file_id, xxhash64("_metadata.file_path")).alias("request_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        col("value").alias("body"),
    )


def decode_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ID and parse each into typed fields with a validation ``status``.

    The status is the first failed check (not_an_object, bad_date, bad_days, bad_products), or
    accepted if all pass. Only accepted requests have ``entries``. Any 32-bit integer is a valid
    ``days`` value.
    """
    require_columns(requests_df, REQUEST_COLUMNS, "The requests table")
    return _decode(one_row_per_key(requests_df.select(*REQUEST_COLUMNS), "request_id"))


def _decode(requests_df: DataFrame) -> DataFrame:
    prefixed_body = regexp_replace("body", _JSON_STRING_PATTERN, '"_$1')
    parsed_df = with_columns_once(
        requests_df.withColumn("marked", prefixed_body),
        {
            "head": from_json("marked", REQUEST_HEADER_SCHEMA, _STRICT_JSON_OPTIONS),
            "list": from_json("marked", PRODUCT_LIST_SCHEMA, _STRICT_JSON_OPTIONS),
        },
    ).withColumns(
        {
            "request_date": parse_iso_date(_parse_string(col("head._date"))),
            "days": _parse_int(col("head._days"), default=1),
        }
    )

    is_object = (
        col("head").isNotNull() & isnull("head.corrupt") & _is_single_json_value("body")
    )
    has_invalid_entry = exists(
        "list._products",
        lambda entry: entry.isNull() | _parse_double(entry["_price"], 0.0).isNull(),
    )
    status = (
        when(~is_object.eqNullSafe(True), "not_an_object")
        .when(isnull("request_date"), "bad_date")
        .when(isnull("days"), "bad_days")
        .when(col("list.corrupt").isNotNull() | has_invalid_entry, "bad_products")
        .otherwise(STATUS_ACCEPTED)
    )
    entries = transform(
        "list._products",
        lambda entry: struct(
            _parse_string(entry["_productName"]).alias("product_name"),
            _parse_double(entry["_price"], 0.0).alias("price"),
        ),
    )
    return with_columns_once(parsed_df, {"status": status}).select(
        *REQUEST_COLUMNS,
        "status",
        "request_date",
        "days",
        _parse_string(col("head._season")).alias("season"),
        when(col("status") == STATUS_ACCEPTED, coalesce(entries, array())).alias(
            "entries"
        ),
    )


def filter_accepted_requests(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded requests that passed validation."""
    return decoded_df.filter(col("status") == STATUS_ACCEPTED)


def filter_rejected_requests(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded requests to quarantine, with their body and rejection reason."""
    return decoded_df.filter(col("status") != STATUS_ACCEPTED).select(
        "request_id", "received_at", "body", col("status").alias("reason")
    )


def explode_request_products(decoded_df: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per product, with its zero-based list position."""
    header_columns = ["received_at", "request_date", "days", "season"]
    return decoded_df.select(
        "request_id", *header_columns, posexplode("entries").alias("entry_no", "entry")
    ).select("request_id", "entry_no", *header_columns, "entry.*")


def audit_requests(requests_df: DataFrame) -> DataFrame:
    """Return each request's delivery count, status and, if accepted, product count.

    Deliveries are decoded before aggregation to avoid shuffling the request bodies.
    """
    require_columns(requests_df, REQUEST_COLUMNS, "The requests table")
    return (
        _decode(requests_df.select(*REQUEST_COLUMNS))
        .withColumn("entry_count", array_size("entries"))
        .groupBy("request_id", "received_at", "status", "entry_count")
        .agg(count("*").alias("deliveries"))
        .select("request_id", "received_at", "deliveries", "status", "entry_count")
    )


def write_forecasts(forecasts_df: DataFrame, path: str) -> None:
    """Write forecasts to a new directory as JSON Lines."""
    forecasts_df.write.json(path, ignoreNullFields=False)


def _is_single_json_value(column_name: str) -> Column:
    """Check that the first JSON value has no trailing content, which ``from_json`` ignores.

    Wrapping a single value in brackets yields a one-element array. An unmatched ``]`` could yield
    the same length, so a second check appends a sentinel element and verifies that it is parsed.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), column_name, lit(suffix)))

    return (wrapped_array_length("]") == 1) & (wrapped_array_length(",0]") == 2)


def _parse_string(field: Column) -> Column:
    return when(field.startswith("_"), substr(field, lit(2)))


def _parse_int(field: Column, default: int) -> Column:
    return when(field.isNull(), default).when(
        field.rlike(r"^-?\d+$"), field.try_cast("int")
    )


def _parse_double(field: Column, default: float) -> Column:
    return when(field.isNull(), default).otherwise(field.try_cast("double"))
