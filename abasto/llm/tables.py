"""Corpus table schemas and helpers for preparing operator input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from abasto.operators.skew import one_row_per_key
from abasto.session import make_unique_path
from abasto.sources.tables import read_parquet, get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "benchmark": "item_id string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from a data directory."""
    return read_parquet(
        spark, get_table_path(data_dir, name), SCHEMAS[name], f"Table {name}"
    )


def deduplicate_by_key(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select ``key`` and ``columns``, keeping the row that sorts last for each non-null key."""
    return one_row_per_key(df.select(key, *columns).filter(col(key).isNotNull()), key)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, allowing column pruning."""
    path = make_unique_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
