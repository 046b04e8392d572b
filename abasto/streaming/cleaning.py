"""Streaming ingestion and cleaning of sales exports."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from abasto.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    Fences,
    fenced_reason,
    iqr_bounds,
    line_defect,
    parse_sales_lines,
    quantity_tally,
)
from abasto.operators.packs import normalize_packs
from abasto.operators.sales import add_derived_columns
from abasto.session import checkpoint
from abasto.sources import exports
from abasto.sources.outputs import VersionedOutput, read_report, write_report
from abasto.sources.stored_tables import StoredTables, Table
from abasto.sources.tables import SCHEMAS
from abasto.streaming.runner import start_micro_batch_query

TYPED_LINES = Table(
    "typed_lines",
    "file_id bigint, record_no int, arrived_at timestamp_ntz, product string, quantity double, "
    "unit string, unit_price double, sale_date date",
)
REJECTED_RECORDS = Table(
    "rejected_records",
    "file_id bigint, file_name string, record_no int, reason string, detail string",
)
SEEN_FILES = Table("seen_files", "file_id bigint", order=("file_id",))
CLEAN_LINES = Table(
    "clean_lines",
    "line_id bigint, product string, quantity double, unit_price double, sale_date date, "
    "weekday string, season string, log_quantity double",
)
REJECTED_LINES = Table("rejected_lines", f"{SCHEMAS['raw_sales']}, reason string")


def ingest_exports(
    files_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append each file's parsed sales lines exactly once and quarantine unparseable records.

    Files are deduplicated within each task and then checked against the stored IDs. This avoids
    streaming deduplication, which would shuffle every copy of a file to a single task.
    """

    def process_batch(
        batch_df: DataFrame, store: StoredTables
    ) -> dict[Table, DataFrame]:
        new_files_df = store.unseen(batch_df, SEEN_FILES)
        records_df = checkpoint(exports.parse_records(new_files_df))
        return {
            TYPED_LINES: parse_sales_lines(exports.filter_accepted_records(records_df)),
            REJECTED_RECORDS: exports.filter_rejected_records(records_df),
            SEEN_FILES: new_files_df.select("file_id").distinct(),
        }

    return start_micro_batch_query(files_df, path, process_batch, interval)


def initialize_outlier_bounds(
    raw_df: DataFrame, path: str, rules: CleaningRules = DEFAULT_RULES
) -> Fences:
    """Return the stream's IQR bounds, computing and saving them from a full export if missing."""
    spark = raw_df.sparkSession
    bounds_output = VersionedOutput(spark, f"{path}/fences")
    if not bounds_output.versions():
        bounds = iqr_bounds(
            quantity_tally(raw_df, rules), rules.iqr_multiplier, weight="lines"
        )
        with bounds_output.publish() as version_path:
            write_report(spark, version_path, asdict(bounds))
    return load_outlier_bounds(spark, path)


def load_outlier_bounds(spark: SparkSession, path: str) -> Fences:
    """Load the bounds saved by ``initialize_outlier_bounds`` for the stream at ``path``."""
    return Fences(**read_report(spark, f"{path}/fences"))


def start_cleaning_stream(
    raw_df: DataFrame,
    path: str,
    interval: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append valid lines within the saved outlier bounds and quarantine the rest with a reason.

    The rare-product filter is skipped because a stream cannot know final product frequencies.
    """
    bounds = load_outlier_bounds(raw_df.sparkSession, path)

    def process_batch(batch_df: DataFrame, _: StoredTables) -> dict[Table, DataFrame]:
        lines_df = parse_sales_lines(batch_df, rules.date_layouts)
        lines_df = lines_df.withColumn("reason", fenced_reason(line_defect(), bounds))
        valid_df = normalize_packs(lines_df.filter(isnull("reason")), rules.whole_words)
        return {
            CLEAN_LINES: add_derived_columns(valid_df),
            REJECTED_LINES: lines_df.dropna(subset=["reason"]),
        }

    return start_micro_batch_query(raw_df, path, process_batch, interval)
