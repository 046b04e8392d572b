"""Streaming sales aggregations. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from abasto.operators.sales import (
    FREQUENT_LINE_THRESHOLD,
    add_mean_price,
    aggregate_daily_totals,
    modal_price,
    drop_null_products,
)
from abasto.sources.stored_tables import StoredTables, Table
from abasto.streaming.runner import start_update_mode_query

DAILY_SALES = Table(
    "daily_sales",
    "product string, sale_date date, line_count bigint, quantity double, unit_price double",
    keys=("product", "sale_date"),
)
PRODUCT_SUMMARY = Table(
    "product_summary",
    "product string, modal_price double, line_count bigint, is_frequent boolean, "
    "modal_lines bigint",
    keys=("product",),
)


def track_daily_sales(
    sales_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert sales totals for each product and date present in a micro-batch."""
    daily_df = add_mean_price(aggregate_daily_totals(sales_df))
    return start_update_mode_query(
        daily_df, path, lambda updates_df, _: {DAILY_SALES: updates_df}, interval
    )


def track_product_summary(
    sales_df: DataFrame,
    path: str,
    interval: str | None = None,
    frequency_threshold: int = FREQUENT_LINE_THRESHOLD,
) -> StreamingQuery:
    """Upsert the modal price and line count for each product present in a micro-batch.

    The state holds one count per product and one per (product, price) pair. Counts only increase,
    so the new mode is either the stored mode or a price whose count changed in this batch.
    """
    counts_df = (
        drop_null_products(sales_df)
        .groupingSets([["product"], ["product", "unit_price"]], "product", "unit_price")
        .agg(count("*").alias("lines"))
    )

    def process_batch(
        updates_df: DataFrame, store: StoredTables
    ) -> dict[Table, DataFrame]:
        existing_df = store.read(PRODUCT_SUMMARY).select(
            "product",
            col("modal_price").alias("unit_price"),
            col("modal_lines").alias("lines"),
        )
        # The maximum is the product's total count, which is at least any of its per-price counts.
        line_count = F.max("lines")
        summary_df = (
            updates_df.withColumn("is_changed", lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy("product")
            .agg(
                modal_price().alias("modal_price"),
                line_count.alias("line_count"),
                (line_count > frequency_threshold).alias("is_frequent"),
                F.max(when(isnotnull("unit_price"), col("lines"))).alias("modal_lines"),
                bool_or("is_changed").alias("is_changed"),
            )
        )
        return {PRODUCT_SUMMARY: summary_df.filter("is_changed")}

    return start_update_mode_query(counts_df, path, process_batch, interval)
