"""Build the demand panel: one row per modelled product per calendar day.

Sales lines are aggregated by product and day before any grouping by product alone. This limits
skew, since no product has more rows than there are days in the calendar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    sequence,
    struct,
    try_divide,
    when,
)

from abasto.functions.calendar import date_range
from abasto.functions.numeric import log1p_or_zero
from abasto.operators.sales import (
    FREQUENT_LINE_THRESHOLD,
    add_calendar_labels,
    aggregate_daily_sales,
    get_date_bounds,
    filter_frequent_products,
    count_lines_by_price,
    select_sales_columns,
    summarize_prices,
)
from abasto.session import checkpoint

# Window functions over the panel buffer a task's rows in memory, once per required sort order.
_PANEL_ROWS_PER_TASK = 250_000


def get_calendar_span(sales: DataFrame) -> tuple[Column, Column]:
    """Return the first and last sale dates as scalar subqueries, including infrequent products."""
    date_bounds = (
        get_date_bounds(sales).select(struct("first_date", "last_date")).scalar()
    )
    return date_bounds["first_date"], date_bounds["last_date"]


def build_product_date_grid(products: DataFrame, days: Column) -> DataFrame:
    """Explode the ``days`` array into one row per product and ``sale_date``."""
    return products.withColumn("sale_date", explode(days))


def densify(
    daily_df: DataFrame, first_date: Column, last_date: Column, values: list[str]
) -> DataFrame:
    """Add each product's missing dates from ``first_date`` to ``last_date``, with null ``values``.

    Each input row generates the missing dates before it. Only the sparse rows are shuffled, and
    the dense result stays partitioned by product for downstream window functions.
    """
    window = Window.partitionBy("product").orderBy("sale_date")
    start = coalesce(date_add(lag("sale_date").over(window), 1), first_date)
    end = when(lead("sale_date").over(window).isNull(), last_date).otherwise(
        col("sale_date")
    )
    ranges_df = daily_df.withColumns(
        {"start": start, "end": end, "sold_on": col("sale_date")}
    )
    has_sale = col("sale_date") == col("sold_on")
    return (
        build_product_date_grid(ranges_df, sequence("start", "end"))
        .withColumns({name: when(has_sale, col(name)) for name in values})
        .select(*daily_df.columns)
    )


def fill_zero_demand(days: DataFrame) -> DataFrame:
    """Fill null quantities with 0 and add ``log_quantity``, using 0 where the log is undefined."""
    return days.fillna({"quantity": 0.0}).withColumn(
        "log_quantity", log1p_or_zero("quantity")
    )


def impute_price(days: DataFrame) -> DataFrame:
    """Fill null ``unit_price`` values with the product's ``modal_price``."""
    return days.withColumn("unit_price", coalesce("unit_price", "modal_price"))


def impute_and_label_days(days: DataFrame) -> DataFrame:
    """Impute missing quantities and prices in the dense daily rows and add calendar labels."""
    return add_calendar_labels(impute_price(fill_zero_demand(days)))


def build_panel(
    sales: DataFrame, more_than: int = FREQUENT_LINE_THRESHOLD
) -> DataFrame:
    """Build the dense daily demand panel for products with more than ``more_than`` sales lines."""
    return select_sales_columns(build_panel_with_modal_price(sales, more_than))


def build_panel_with_modal_price(
    sales: DataFrame, more_than: int = FREQUENT_LINE_THRESHOLD
) -> DataFrame:
    """Build the demand panel, keeping each product's ``modal_price`` alongside the daily price."""
    products_df, first_date, last_date = _get_products_and_span(sales, more_than)
    num_partitions = _estimate_panel_partitions(products_df, first_date, last_date)
    daily_df = (
        aggregate_daily_sales(sales)
        .join(products_df, "product")
        .repartition(num_partitions, "product")
    )
    return impute_and_label_days(
        densify(daily_df, first_date, last_date, values=["quantity", "unit_price"])
    )


def build_panel_tail(
    sales: DataFrame, days: int, more_than: int = FREQUENT_LINE_THRESHOLD
) -> DataFrame:
    """Build only the last ``days`` days of the panel, including each product's ``modal_price``."""
    products_df, first_date, last_date = _get_products_and_span(sales, more_than)
    start_date = greatest(first_date, date_sub(last_date, days - 1))
    grid_df = build_product_date_grid(products_df, date_range(start_date, last_date))
    daily_df = aggregate_daily_sales(sales.filter(col("sale_date") >= start_date))
    return impute_and_label_days(
        grid_df.join(daily_df, ["product", "sale_date"], "left")
    )


def compute_weekday_season_demand(panel_df: DataFrame) -> DataFrame:
    """Compute mean demand per product, season and weekday, and its ratio to the product's mean."""
    window = Window.partitionBy("product")
    overall_mean = F.sum("total_quantity").over(window) / F.sum("day_count").over(
        window
    )
    return (
        panel_df.groupBy("product", "season", "weekday")
        .agg(
            count("*").alias("day_count"),
            count_if(col("quantity") > 0).alias("demand_days"),
            F.sum("quantity").alias("total_quantity"),
            avg("quantity").alias("mean_quantity"),
        )
        .withColumn("demand_index", try_divide("mean_quantity", overall_mean))
    )


def _estimate_panel_partitions(
    products_df: DataFrame, first_date: Column, last_date: Column
) -> int:
    """Estimate the number of partitions from the dense panel's row count.

    Spark would otherwise size partitions from the much smaller sparse input.
    """
    row_count_df = products_df.select(
        (date_diff(last_date, first_date) + 1).alias("days")
    ).agg(F.sum("days"))
    num_partitions = (row_count_df.collect()[0][0] or 0) // _PANEL_ROWS_PER_TASK + 1
    return max(num_partitions, products_df.sparkSession.sparkContext.defaultParallelism)


def _get_products_and_span(
    sales: DataFrame, more_than: int
) -> tuple[DataFrame, Column, Column]:
    """Return the modelled products with their modal price, and the calendar span, in one scan."""
    date_aggs = F.min("sale_date").alias("first"), F.max("sale_date").alias("last")
    price_counts_df = count_lines_by_price(sales, *date_aggs)
    date_bounds = array(F.min("first"), F.max("last")).alias("ends")
    summary_df = checkpoint(summarize_prices(price_counts_df, more_than, date_bounds))
    span = get_calendar_span(summary_df.withColumn("sale_date", explode("ends")))
    return filter_frequent_products(summary_df), *span
