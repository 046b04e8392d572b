"""Incrementally update daily forecast error metrics per run from the prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from abasto.functions.metrics import symmetric_percent_error
from abasto.operators.evaluation import UNIT_MARGIN, get_valid_predictions
from abasto.session import checkpoint
from abasto.sources.stored_tables import StoredTables, Table
from abasto.streaming.runner import start_micro_batch_query

DAILY_ACCURACY = Table(
    "daily_accuracy",
    "run_id bigint, sale_date date, row_count bigint, mae double, smape double, within_one bigint, "
    "abs_error double, percent_error double",
    keys=("run_id", "sale_date"),
)
SEEN_ROWS = Table(
    "seen_rows",
    "run_id bigint, product string, sale_date date",
    order=("run_id", "sale_date"),
)


def track_accuracy(
    predictions_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert error metrics for each run and date with new predictions, ignoring duplicates.

    Error sums are stored alongside the means so that each batch can be merged incrementally.
    """
    keys = list(DAILY_ACCURACY.keys)

    def process_batch(
        batch_df: DataFrame, store: StoredTables
    ) -> dict[Table, DataFrame]:
        errors_df = checkpoint(get_valid_predictions(store.unseen(batch_df, SEEN_ROWS)))
        percent_error = symmetric_percent_error(col("quantity"), col("predicted_units"))
        agg_exprs = {
            "row_count": count("*"),
            "within_one": count_if(col("abs_error") <= UNIT_MARGIN),
            "abs_error": F.sum("abs_error"),
            "percent_error": F.sum(percent_error),
        }
        batch_totals_df = errors_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        existing_df = store.read(DAILY_ACCURACY, matching=batch_totals_df.select(*keys))
        daily_metrics_df = (
            batch_totals_df.unionByName(existing_df.select(*batch_totals_df.columns))
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in agg_exprs))
            .withColumn("mae", col("abs_error") / col("row_count"))
            .withColumn("smape", col("percent_error") / col("row_count"))
        )
        return {DAILY_ACCURACY: daily_metrics_df, SEEN_ROWS: errors_df}

    return start_micro_batch_query(predictions_df, path, process_batch, interval)
