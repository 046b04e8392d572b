"""Readers and parsers for point-of-sale (POS) CSV exports.

Exports vary in column order, extra columns and line endings, but Spark's CSV reader applies one
header to all files. They are therefore read as *deliveries*, one row per file with its full text,
and each is parsed using its own header. Use ``read_raw_sales`` for exports that share one layout.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from abasto.errors import InputError
from abasto.functions.parsing import null_if_missing
from abasto.operators.frames import require_columns, with_columns_once
from abasto.operators.skew import one_row_per_key

# Maps each required export header to its output column name.
EXPORT_HEADERS = {
    "Producto": "producto",
    "Cant": "cant",
    "Unidad": "unidad",
    "Valor Unitario": "valor_unitario",
    "Entrega Emision GRE": "entrega_emision_gre",
}
EXPORT_FIELDS = tuple(EXPORT_HEADERS.values())

DELIVERY_COLUMNS = ("file_id", "file_name", "arrived_at", "content")

# All fields are strings: the cleaning stage handles casting and tracks parse failures.
RECORD_SCHEMA = ", ".join(f"{name} string" for name in ("line_label", *EXPORT_FIELDS))

_BOM_PATTERN = r"^\x{FEFF}"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'


def read_raw_sales(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read exports that share one header as ``line_id`` (the first column) and five string fields.

    The read fails if any file has a different header. Pass ``multi_line=False`` to let Spark split
    large files across tasks; this is safe only if no field contains a line break.
    """
    reader = spark.read.options(escape='"', multiLine=multi_line)
    try:
        header = [name or "" for name in reader.csv(path).first() or ()]
    except AnalysisException as error:
        raise InputError(f"No sales export at {path}") from error
    if missing := [name for name in EXPORT_HEADERS if name not in header[1:]]:
        raise InputError(
            f"The export at {path} lacks the header(s) {', '.join(missing)}"
        )
    if len({name.lower() for name in header}) < len(header):
        raise InputError(
            f"The export at {path} repeats a header; read it as deliveries instead"
        )
    schema = StructType([StructField(name, StringType()) for name in header])
    export_df = reader.csv(path, schema, header=True, enforceSchema=False)
    export_df = export_df.toDF(*(f"field_{i}" for i in range(len(header))))
    return export_df.select(
        export_df[0].try_cast("bigint").alias("line_id"),
        *(
            null_if_missing(export_df[header.index(name, 1)]).alias(field)
            for name, field in EXPORT_HEADERS.items()
        ),
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of export files as deliveries, each keyed by a hash of its path."""
    try:
        exports_df = spark.read.text(path, wholetext=True)
    except AnalysisException as error:
        raise InputError(f"No sales exports at {path}") from error
    return exports_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("arrived_at"),
        col("value").alias("content"),
    )


def parse_files(deliveries_df: DataFrame) -> DataFrame:
    """Replace each delivery's content with its ``status``, ``missing_headers`` and ``records``.

    Also adds ``positions`` (the required headers' indices) and ``width`` (the header column count).
    """
    require_columns(deliveries_df, DELIVERY_COLUMNS, "The deliveries table")
    text = regexp_replace(coalesce("content", lit("")), _BOM_PATTERN, "")
    parsed_df = with_columns_once(
        deliveries_df, {"lines": regexp_extract_all(text, lit(_RECORD_PATTERN), 0)}
    )

    header = coalesce(transform(_fields(get("lines", 0)), _unquote), array())
    parsed_df = with_columns_once(parsed_df.drop("content"), {"header": header})
    data_headers = F.slice("header", 2, size("header"))
    parsed_df = parsed_df.withColumn(
        "positions",
        array(*(array_position(data_headers, name) for name in EXPORT_HEADERS)),
    )
    missing = F.filter(lit(list(EXPORT_HEADERS)), lambda _, i: get("positions", i) == 0)
    status = (
        when(size("lines") == 0, "empty")
        .when(array_contains("positions", 0), "missing_headers")
        .otherwise("ok")
    )
    return parsed_df.withColumns(
        {
            "status": status,
            "missing_headers": missing,
            "width": size("header"),
            "records": F.slice("lines", 2, size("lines")),
        }
    ).drop("lines", "header")


def audit_files(deliveries_df: DataFrame) -> DataFrame:
    """Report each file's delivery count, header status and malformed record counts.

    Deliveries are validated map-side, so only the audit results are shuffled.
    """
    field_counts = transform("records", lambda record: size(_fields(record)))
    metrics = {
        "record_count": size("widths").cast("bigint"),
        "short_records": _count_where(
            "widths", lambda field_count: field_count < col("width")
        ),
        "long_records": _count_where(
            "widths", lambda field_count: field_count > col("width")
        ),
    }
    report_cols = ["status", "missing_headers", *metrics]
    return (
        parse_files(deliveries_df)
        .withColumn("widths", field_counts)
        .withColumns(metrics)
        .groupBy("file_id", "file_name", *report_cols)
        .agg(count("*").alias("deliveries"))
        .select("file_id", "file_name", "deliveries", *report_cols)
    )


def parse_records(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate files, then return one row per record of a valid file and one per invalid file.

    Accepted records have a null ``reason`` and the columns of ``RECORD_SCHEMA``. Rejected rows have
    a ``reason`` (empty, missing_headers or too_many_fields) and a ``detail`` to help fix them.
    """
    require_columns(deliveries_df, DELIVERY_COLUMNS, "The deliveries table")
    files_df = parse_files(one_row_per_key(deliveries_df, "file_id"))
    valid_file_records = when(col("status") == "ok", col("records"))
    records_df = (
        files_df.select("*", posexplode_outer(valid_file_records).alias("at", "record"))
        .filter(col("record").isNotNull() | (col("status") != "ok"))
        .drop("records")
    )
    records_df = with_columns_once(records_df, {"fields": _fields(col("record"))})

    has_extra_fields = size("fields") > col("width")
    indices = [
        lit(0),
        *(get("positions", i).cast("int") for i in range(len(EXPORT_FIELDS))),
    ]
    values = [null_if_missing(_unquote(get("fields", index))) for index in indices]
    reason = when(col("status") != "ok", col("status")).when(
        has_extra_fields, "too_many_fields"
    )
    header_detail = when(
        col("status") == "missing_headers", array_join("missing_headers", ", ")
    )
    records_df = records_df.withColumn(
        "values", struct(*values).cast(f"struct<{RECORD_SCHEMA}>")
    )
    return records_df.select(
        "file_id",
        "file_name",
        "arrived_at",
        (col("at") + 1).alias("record_no"),
        reason.alias("reason"),
        header_detail.when(has_extra_fields, col("record")).alias("detail"),
        "values.*",
    )


def filter_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return the ``parse_records`` rows that were accepted as sale lines."""
    return records_df.filter(col("reason").isNull()).select(
        "file_id", "record_no", "arrived_at", "line_label", *EXPORT_FIELDS
    )


def filter_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the ``parse_records`` rows to quarantine; rejected files have a null ``record_no``."""
    return records_df.filter(col("reason").isNotNull()).select(
        "file_id", "file_name", "record_no", "reason", "detail"
    )


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _count_where(array_col: str, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(array_col, condition)).cast("bigint")
