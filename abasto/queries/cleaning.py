"""Queries that read, audit and clean the sales exports."""

from pyspark.sql import DataFrame, SparkSession

from abasto.operators import cleaning, packs
from abasto.operators.cleaning import Cleaning
from abasto.plans import cleaning as jobs
from abasto.queries import inputs
from abasto.session import make_unique_path
from abasto.sources.exports import audit_files
from abasto.sources.tables import read_table


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated CSV files into string columns with standardized names."""
    files_df = read_table(spark, data_dir, "sales_csv_files")
    return jobs.ingest_exports(files_df, make_unique_path(spark, "records")).drop(
        "arrived_at"
    )


def sales_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate deliveries, missing headers and field count mismatches for each file."""
    return audit_files(read_table(spark, data_dir, "sales_csv_files"))


def clean_sales_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered files, write the training input CSV and return the cleaned lines."""
    files_df = read_table(spark, data_dir, "sales_csv_files")
    return jobs.clean_files(files_df, make_unique_path(spark, "clean-files"))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the export table: parse types, drop outliers and convert packs to units."""
    raw_df = inputs.load_export_lines(spark, data_dir)
    return jobs.clean_table(raw_df, make_unique_path(spark, "clean-sales"))


def history_csv_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales history in the cleaned CSV format and read it back."""
    return jobs.hand_over_csv(
        inputs.sales(spark, data_dir), make_unique_path(spark, "handover")
    )


def parse_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every export line into typed columns, with null for missing or unparseable fields."""
    parsed_df = cleaning.parse_sales_lines(inputs.load_export_lines(spark, data_dir))
    return parsed_df.select("line_id", *cleaning.PARSERS)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and unparseable values in each required column of the export."""
    return cleaning.missing_value_profile(inputs.load_export_lines(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export lines removed by each cleaning rule and the lines remaining after it."""
    return Cleaning(inputs.load_export_lines(spark, data_dir)).funnel()


def rejected_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return each rejected line with its raw values and rejection reason."""
    raw_df = inputs.load_export_lines(spark, data_dir)
    return jobs.quarantine_lines(raw_df, make_unique_path(spark, "rejected-lines"))


def quantity_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, IQR fences and outlier counts of sold quantities."""
    return cleaning.fence_report(inputs.load_export_lines(spark, data_dir))


def product_cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's lines and units dropped by the global rules, and whether it is kept."""
    return Cleaning(inputs.load_export_lines(spark, data_dir)).product_loss()


def pack_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product description in the export into base name, pack factor and pack units."""
    return packs.pack_clauses(read_table(spark, data_dir, "raw_sales"))


def pack_clauses_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pack clauses with whole-word matching and flag differences from the default rule."""
    return packs.compare_pack_rules(read_table(spark, data_dir, "raw_sales"))


def normalize_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert complete export lines to single units, including bulk orders and rare products."""
    parsed_df = cleaning.parse_sales_lines(inputs.load_export_lines(spark, data_dir))
    return packs.normalize_packs(cleaning.drop_incomplete(parsed_df)).select(
        "line_id",
        "product",
        "sale_date",
        "packs",
        "pack_price",
        "factor",
        "quantity",
        "unit_price",
    )
