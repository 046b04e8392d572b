"""Schemas, batch readers and stream readers for the wholesaler's Parquet tables."""

from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from abasto.errors import InputError
from abasto.operators.frames import require_columns
from abasto.session import BATCH_BYTES, limit
from abasto.sources import files

SALES_SCHEMA = "product string, quantity double, unit_price double, sale_date date"

SCHEMAS = {
    "raw_sales": (
        "line_id bigint, producto string, cant string, unidad string, valor_unitario string, "
        "entrega_emision_gre string"
    ),
    "sales_csv_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, content string",
    "sales_history": f"{SALES_SCHEMA}, loaded_on date",
    "products": "id bigint, product_name string",
    "order_headers": "id bigint, order_date timestamp_ntz",
    "order_details": "id bigint, order_id bigint, product_id bigint, quantity double",
    "forecast_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "past_predictions": (
        "run_id bigint, product string, sale_date date, quantity double, prediction double"
    ),
    "model_trees": (
        "tree_id bigint, nodes array<struct<node_id int, feature string, threshold double, "
        "yes_node int, no_node int, missing_node int, leaf_value double>>"
    ),
}


class OrderTables(NamedTuple):
    """The three tables of the order database."""

    order_details: DataFrame
    order_headers: DataFrame
    products: DataFrame

    def stacked(self) -> DataFrame:
        """Union the tables by name, adding ``source_table`` and null-filling missing columns."""
        tagged_dfs = [
            df.select(lit(table_name).alias("source_table"), "*")
            for table_name, df in self._asdict().items()
        ]
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def conform_to_schema(df: DataFrame, schema: str, source_name: str) -> DataFrame:
    """Select and cast the columns in ``schema``, raising a clear error if any are missing."""
    fields = StructType.fromDDL(schema)
    require_columns(df, fields.fieldNames(), source_name)
    return df.selectExpr(
        *(
            f"cast({field.name} as {field.dataType.simpleString()}) {field.name}"
            for field in fields
        )
    )


def read_parquet(
    spark: SparkSession, path: str, schema: str, source_name: str
) -> DataFrame:
    """Read Parquet as ``schema``, raising a clear error if the data or a column is missing."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(f"{source_name} is missing or unreadable at {path}") from error
    return conform_to_schema(df, schema, source_name)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table declared in ``SCHEMAS`` from ``data_dir``."""
    return read_parquet(
        spark,
        get_table_path(data_dir, table_name),
        SCHEMAS[table_name],
        f"Table {table_name}",
    )


def read_order_tables(spark: SparkSession, data_dir: str) -> OrderTables:
    """Read the order database tables from ``data_dir``."""
    return OrderTables(
        *(read_table(spark, data_dir, name) for name in OrderTables._fields)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, paced: bool = True
) -> DataFrame:
    """Read a table as a stream, processing existing files first and new files as they arrive.

    If ``paced``, micro-batches are limited to ``spark.abasto.batchBytes`` so that little work is
    lost if the query stops while processing a backlog.
    """
    path = get_table_path(data_dir, table_name)
    # Fail fast on a missing table or column. Allow an empty directory, as files may arrive later.
    if not files.exists(spark, path) or files.get_size_bytes(spark, path):
        read_table(spark, data_dir, table_name)
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if paced:
        reader = reader.option("maxBytesPerTrigger", limit(spark, BATCH_BYTES))
    # Raise maxFileAge so files with old modification times are not skipped. Use a glob pattern
    # because the file source rejects a literal path to a single file.
    reader = reader.option("maxFileAge", "36500d")
    escaped_path = files.escape_glob(path)
    return reader.parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")


def stream_order_tables(
    spark: SparkSession, data_dir: str, paced: bool = True
) -> OrderTables:
    """Read order details and headers as streams, and the product catalogue as a static snapshot."""
    return OrderTables(
        stream_table(spark, data_dir, "order_details", paced),
        stream_table(spark, data_dir, "order_headers", paced),
        read_table(spark, data_dir, "products"),
    )
