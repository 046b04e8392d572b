"""Jobs that incrementally update stored tables from a new load.

All changes from a load are committed atomically under its load id. Loads are therefore idempotent,
and an interrupted job leaves the tables unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    date_sub,
    isnull,
    lit,
    struct,
    when,
)

from abasto.functions.calendar import date_range
from abasto.operators.frames import prefilter_by_ranges
from abasto.operators.ordering import get_last_n_rows
from abasto.operators.panel import impute_and_label_days, build_product_date_grid
from abasto.operators.sales import (
    FREQUENT_LINE_THRESHOLD,
    SALES_COLUMNS,
    add_mean_price,
    aggregate_daily_totals,
    get_date_bounds,
    count_lines_by_price,
    summarize_prices,
)
from abasto.operators.skew import join_table
from abasto.session import checkpoint, run_concurrently
from abasto.sources.stored_tables import StoredTables, Table

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

DAILY_TOTALS = Table(
    "daily_totals",
    "product string, sale_date date, line_count bigint, quantity double, price_sum double, "
    "price_count bigint, change_kind string, load_id string",
    keys=("product", "sale_date"),
)
PRICE_COUNTS = Table("price_counts", "product string, unit_price double, lines bigint")
PRODUCTS = Table(
    "products",
    "product string, modal_price double, line_count bigint, is_frequent boolean",
    keys=("product",),
)
CALENDAR = Table("calendar", "first_date date, last_date date", replaced=True)
PANEL = Table(
    "panel",
    "product string, quantity double, unit_price double, sale_date date, weekday string, "
    "season string, log_quantity double, change_kind string, load_id string",
    keys=("product", "sale_date"),
)
CURRENT_FORECASTS = Table(
    "current_forecasts",
    "product_name string, forecast_date date, predicted_quantity double, step int, "
    "request_id bigint, entry_no int, received_at timestamp_ntz",
    keys=("product_name", "forecast_date"),
)

_PRECEDENCE_COLUMNS = ("received_at", "request_id", "entry_no")

DateSpan = tuple[Column, Column]


def split_latest_loads(sales: DataFrame, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Split sales into older and recent loads, with a cutoff ``days`` days before the latest load."""
    cutoff_date = sales.agg(date_sub(F.max("loaded_on"), days)).collect()[0][0]
    is_recent = col("loaded_on") > lit(cutoff_date).cast("date")
    return sales.filter(~is_recent), sales.filter(is_recent)


def merge_sales(sales: DataFrame, path: str, load_id: str) -> None:
    """Merge a load of sale lines, including late-arriving ones, into the stored daily totals."""
    store = StoredTables(sales.sparkSession, path)
    if load_id not in store.labels:
        store.commit(
            load_id, {DAILY_TOTALS: _merge_daily_totals(store, sales, load_id)}
        )


def read_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored daily sales; ``change_kind`` shows how the latest load affected each row."""
    return add_mean_price(
        _read_with_change_kind(StoredTables(spark, path), DAILY_TOTALS)
    ).select(
        "product", "sale_date", "line_count", "quantity", "unit_price", "change_kind"
    )


def refresh_panel(
    sales: DataFrame, path: str, load_id: str, more_than: int = FREQUENT_LINE_THRESHOLD
) -> None:
    """Merge a load of sale lines into the stored demand panel, writing only changed rows.

    These are the product-days in the load, new calendar days, all days of newly modelled products,
    and days with an imputed price for products whose modal price changed. Earlier lines are never
    rescanned: the daily totals and price counts stored with the panel are sufficient.
    """
    spark = sales.sparkSession
    store = StoredTables(spark, path)
    if load_id in store.labels:
        return
    price_counts = count_lines_by_price(sales)
    daily_totals, products, (old_span, new_span) = run_concurrently(
        spark,
        [
            lambda: checkpoint(_merge_daily_totals(store, sales, load_id)),
            lambda: checkpoint(_merge_product_summary(store, price_counts, more_than)),
            lambda: _get_calendar_spans(store, sales),
        ],
    )
    calendar = spark.range(1, numPartitions=1).select(*new_span).toDF(*CALENDAR.columns)
    panel_changes = _compute_changed_panel_rows(
        store, daily_totals, products, old_span, new_span
    )
    store.commit(
        load_id,
        {
            DAILY_TOTALS: daily_totals,
            PRICE_COUNTS: price_counts,
            PRODUCTS: products,
            CALENDAR: calendar,
            PANEL: panel_changes.withColumn("load_id", lit(load_id)),
        },
    )


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored demand panel; ``change_kind`` shows how the latest load affected each row."""
    return _read_with_change_kind(StoredTables(spark, path), PANEL)


def upsert_forecasts(forecasts: DataFrame, path: str, load_id: str) -> None:
    """Upsert daily forecasts, keeping one current row per product and day.

    The request with the latest ``received_at`` takes precedence, regardless of load order.
    """
    store = StoredTables(forecasts.sparkSession, path)
    if load_id in store.labels:
        return
    keys = list(CURRENT_FORECASTS.keys)
    incoming = get_last_n_rows(forecasts, keys, _PRECEDENCE_COLUMNS, 1)
    forecast_dates = forecasts.select("forecast_date")
    stored = prefilter_by_ranges(
        store.read(CURRENT_FORECASTS), "forecast_date", forecast_dates
    )
    existing = stored.select(*keys, struct(*_PRECEDENCE_COLUMNS).alias("held"))
    should_upsert = isnull("held") | (struct(*_PRECEDENCE_COLUMNS) > col("held"))
    store.commit(
        load_id,
        {
            CURRENT_FORECASTS: incoming.join(existing, keys, "left").filter(
                should_upsert
            )
        },
    )


def _read_with_change_kind(store: StoredTables, table: Table) -> DataFrame:
    is_latest_load = col("load_id").isin(store.labels[-1:])
    change_kind = when(is_latest_load, col("change_kind")).otherwise(UNCHANGED)
    return store.read(table).withColumn("change_kind", change_kind).drop("load_id")


def _merge_daily_totals(
    store: StoredTables, sales: DataFrame, load_id: str
) -> DataFrame:
    """Return updated totals for the product-days present in the load."""
    keys = list(DAILY_TOTALS.keys)
    incoming = aggregate_daily_totals(sales)
    measure_cols = [name for name in incoming.columns if name not in keys]
    stored = prefilter_by_ranges(
        store.read(DAILY_TOTALS), "sale_date", sales.select("sale_date")
    )
    existing = stored.select(*keys, struct(*measure_cols).alias("held"))
    totals = (
        coalesce(col(name) + col(f"held.{name}"), name, f"held.{name}").alias(name)
        for name in measure_cols
    )
    change_kind = when(isnull("held"), INSERTED).otherwise(UPDATED)
    # Join instead of re-aggregating, which would keep every product-day in two more hash tables.
    return incoming.join(existing, keys, "left").select(
        *keys, *totals, change_kind.alias("change_kind"), lit(load_id).alias("load_id")
    )


def _merge_product_summary(
    store: StoredTables, price_counts: DataFrame, more_than: int
) -> DataFrame:
    """Return updated summaries for the products present in the load."""
    incoming_products = price_counts.select("product").distinct()
    stored = join_table(
        store.read(PRICE_COUNTS), incoming_products, ["product"], "semi"
    )
    grouped = price_counts.unionByName(stored).groupBy("product", "unit_price")
    return summarize_prices(grouped.agg(F.sum("lines").alias("lines")), more_than)


def _get_calendar_spans(
    store: StoredTables, sales: DataFrame
) -> tuple[DateSpan, DateSpan]:
    """Return the calendar spans before and after the load; bounds are null if there are no lines."""
    stored_span = store.read(CALENDAR).withColumn("is_old", lit(True))
    spans = stored_span.unionByName(get_date_bounds(sales), allowMissingColumns=True)
    bounds = spans.agg(
        F.min(when(col("is_old"), col("first_date"))),
        F.max(when(col("is_old"), col("last_date"))),
        F.min("first_date"),
        F.max("last_date"),
    ).collect()[0]
    old_first, old_last, new_first, new_last = (
        lit(bound).cast("date") for bound in bounds
    )
    return (old_first, old_last), (new_first, new_last)


def _compute_changed_panel_rows(
    store: StoredTables,
    daily_totals: DataFrame,
    products: DataFrame,
    old_span: DateSpan,
    new_span: DateSpan,
) -> DataFrame:
    keys = list(PANEL.keys)
    stored_products = store.read(PRODUCTS).filter("is_frequent").alias("before")
    updated_products = products.filter("is_frequent").alias("after")
    current_price = coalesce("after.modal_price", "before.modal_price")
    frequent_products = stored_products.join(
        updated_products, "product", "full"
    ).select(
        "product",
        current_price.alias("modal_price"),
        isnull("before.is_frequent").alias("is_new"),
        (~current_price.eqNullSafe(col("before.modal_price"))).alias("is_repriced"),
    )

    all_dates = date_range(*new_span)
    new_dates = array_except(all_dates, date_range(*old_span))
    candidate_dates = when(col("is_new") | col("is_repriced"), all_dates).otherwise(
        new_dates
    )
    days_not_in_load = build_product_date_grid(frequent_products, candidate_dates).join(
        daily_totals, keys, "anti"
    )
    backfill_products = frequent_products.filter(
        col("is_new") | col("is_repriced")
    ).select("product")
    stored_totals = store.read(DAILY_TOTALS, matching=backfill_products)
    candidates = (
        daily_totals.join(frequent_products, "product")
        .withColumn("is_loaded", lit(True))
        .unionByName(
            days_not_in_load.join(stored_totals, keys, "left"), allowMissingColumns=True
        )
    )

    exists_in_panel = ~col("is_new") & col("sale_date").between(*old_span)
    is_updated = col("is_loaded") | (col("is_repriced") & isnull("unit_price"))
    change_kind = when(~exists_in_panel, INSERTED).when(is_updated, UPDATED)
    classified_rows = add_mean_price(candidates).withColumn("change_kind", change_kind)
    changed_rows = classified_rows.dropna(subset=["change_kind"])
    return impute_and_label_days(changed_rows).select(*SALES_COLUMNS, "change_kind")
