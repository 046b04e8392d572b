"""Labels, totals and summaries of typed sale lines. Summaries ignore lines without a product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    date_sub,
    grouping,
    lit,
    log1p,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from abasto.functions.calendar import SEASONS, WEEKDAYS, season_label, weekday_label
from abasto.functions.parsing import null_if_missing

# A product is modelled if it has more sale lines than this.
FREQUENT_LINE_THRESHOLD = 275
# Number of trailing calendar days held out from training for evaluation.
HOLDOUT_DAYS = 30

SALES_COLUMNS = (
    "product",
    "quantity",
    "unit_price",
    "sale_date",
    "weekday",
    "season",
    "log_quantity",
)


def add_calendar_labels(
    df: DataFrame, weekdays: Sequence[str] = WEEKDAYS, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    """Add the ``weekday`` and ``season`` of ``sale_date``."""
    return df.withColumns(
        {
            "weekday": weekday_label("sale_date", weekdays),
            "season": season_label("sale_date", seasons),
        }
    )


def add_log_quantity(df: DataFrame) -> DataFrame:
    """Add ln(1 + quantity), which is null for product returns with quantity <= -1."""
    return df.withColumn("log_quantity", log1p("quantity"))


def add_derived_columns(sales: DataFrame) -> DataFrame:
    """Add ``weekday``, ``season`` and ``log_quantity`` to cleaned sale lines."""
    return add_log_quantity(add_calendar_labels(sales))


def select_sales_columns(df: DataFrame) -> DataFrame:
    """Select the columns shared by cleaned sale lines and the demand panel."""
    return df.select(*SALES_COLUMNS)


def sort_by_date(sales: DataFrame) -> DataFrame:
    """Sort by date for writing. The secondary key lets a skewed date span several partitions."""
    return sales.orderBy("sale_date", spark_partition_id())


def nullify_blank_products(sales: DataFrame) -> DataFrame:
    """Set empty or placeholder product names to null, e.g. names that were only a pack clause."""
    return sales.withColumn("product", null_if_missing(col("product")))


def drop_null_products(sales: DataFrame) -> DataFrame:
    """Drop lines with a null ``product``."""
    return sales.filter(col("product").isNotNull())


def count_lines_by_product(sales: DataFrame) -> DataFrame:
    """Count sale lines per product as ``line_count``."""
    return (
        drop_null_products(sales).groupBy("product").agg(count("*").alias("line_count"))
    )


def count_lines_by_price(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count ``lines`` and compute ``extra_aggs`` per product and exact price, including null prices."""
    grouped = drop_null_products(sales).groupBy("product", "unit_price")
    return grouped.agg(count("*").alias("lines"), *extra_aggs)


def modal_price() -> Column:
    """Aggregate ``count_lines_by_price`` rows to the most frequent price, or the lowest if tied."""
    sort_key = struct(-col("lines"), col("unit_price"))
    return F.min(when(col("unit_price").isNotNull(), sort_key))["unit_price"]


def summarize_prices(
    price_counts: DataFrame,
    more_than: int = FREQUENT_LINE_THRESHOLD,
    *extra_aggs: Column
) -> DataFrame:
    """Roll up ``count_lines_by_price`` rows into a product summary, plus any ``extra_aggs``."""
    return price_counts.groupBy("product").agg(
        modal_price().alias("modal_price"),
        F.sum("lines").alias("line_count"),
        (F.sum("lines") > more_than).alias("is_frequent"),
        *extra_aggs,
    )


def summarize_products(
    sales: DataFrame, more_than: int = FREQUENT_LINE_THRESHOLD
) -> DataFrame:
    """Return each product's modal price, line count and whether it is frequent enough to model.

    Counting per price first keeps every aggregation buffer at a fixed size, whereas ``mode`` would
    collect all of a product's prices in one buffer.
    """
    return summarize_prices(count_lines_by_price(sales), more_than)


def filter_frequent_products(summary: DataFrame) -> DataFrame:
    """Return the frequent products in ``summary`` with their modal price."""
    return summary.filter("is_frequent").select("product", "modal_price")


def aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    """Compute sums and counts per product and day that are additive across loads."""
    return (
        drop_null_products(sales)
        .groupBy("product", "sale_date")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("quantity"),
            F.sum("unit_price").alias("price_sum"),
            count("unit_price").alias("price_count"),
        )
    )


def add_mean_price(daily_totals: DataFrame) -> DataFrame:
    """Replace ``price_sum`` and ``price_count`` with the unweighted mean ``unit_price``."""
    mean_price = try_divide("price_sum", "price_count")
    return daily_totals.withColumn("unit_price", mean_price).drop(
        "price_sum", "price_count"
    )


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Compute line count, quantity, mean price and log quantity per product and sale date."""
    return add_log_quantity(add_mean_price(aggregate_daily_totals(sales)))


def get_date_bounds(sales: DataFrame) -> DataFrame:
    """Return one row with the ``first_date`` and ``last_date`` across all products."""
    return drop_null_products(sales).agg(
        F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date")
    )


def profile_dataset(sales: DataFrame) -> DataFrame:
    """Return one row with the number of rows, columns and distinct products."""
    return sales.agg(
        count("*").alias("row_count"),
        lit(len(sales.columns)).alias("column_count"),
        count_distinct("product").alias("product_count"),
    )


def profile_history(
    sales: DataFrame,
    more_than: int = FREQUENT_LINE_THRESHOLD,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Compute a one-row profile of the sales archive before training, in a single scan."""
    day = when(col("product").isNotNull(), col("sale_date")).alias("day")
    counts = (
        sales.select("product", day)
        .groupingSets([["product"], ["day"]], "product", "day")
        .agg(count("*").alias("lines"), (grouping("product") == 0).alias("by_product"))
    )
    line_count = when(col("by_product"), col("lines"))
    has_product = col("product").isNotNull()
    frequent_count = count_if(has_product & (line_count > more_than))
    calendar_days = date_diff(F.max("day"), F.min("day")) + 1
    return counts.agg(
        coalesce(F.sum(line_count), lit(0)).alias("line_count"),
        coalesce(F.sum(when(~has_product, line_count)), lit(0)).alias("unnamed_lines"),
        count("product").alias("product_count"),
        frequent_count.alias("frequent_products"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count("day").alias("sale_days"),
        date_sub(F.max("day"), holdout_days).alias("cutoff_date"),
        coalesce(frequent_count * calendar_days, lit(0)).alias("panel_rows"),
    )
