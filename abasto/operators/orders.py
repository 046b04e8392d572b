"""Operators that build the order history used as forecast input.

Products are identified by exact name, which may span several ids. A product's lines are sorted by
order date (nulls last) and then by line id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    last,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    to_date,
    when,
)

from abasto.functions.rolling import lag_columns
from abasto.operators.features import (
    HISTORY_FEATURES,
    WINDOW_SIZE,
    drop_warmup,
    collect_last_quantities,
    add_partial_window_features,
    add_rolling_features,
)
from abasto.operators.ordering import add_lags, get_last_n_rows, add_running_total
from abasto.operators.panel import get_calendar_span, densify, fill_zero_demand
from abasto.operators.sales import FREQUENT_LINE_THRESHOLD
from abasto.operators.skew import join_lookup, join_table
from abasto.session import checkpoint
from abasto.sources.tables import OrderTables

HISTORY_COLUMNS = ("order_detail_id", "order_date", "product_name", "quantity")


def line_sort_key() -> list[Column]:
    """Return the sort key for order lines: order date (nulls last), then line id."""
    return [isnull("order_date"), col("order_date"), col("order_detail_id")]


def build_order_history(orders: OrderTables) -> DataFrame:
    """Inner-join order lines to headers and products to add the order date and product name."""
    lines = join_table(
        _join_order_headers(orders),
        _get_product_lookup(orders),
        ["product_id"],
        key_source=orders.order_details,
    )
    return lines.select(*HISTORY_COLUMNS)


def build_history_tail(orders: OrderTables) -> DataFrame:
    """Build only the order history that forecasts need: the last three lines per product id.

    These include the last three lines per product name. Only they are joined to the catalogue.
    """
    last_lines = get_last_n_rows(
        _join_order_headers(orders), ["product_id"], line_sort_key(), WINDOW_SIZE
    )
    return last_lines.join(_get_product_lookup(orders), "product_id").select(
        *HISTORY_COLUMNS
    )


def filter_named_lines(history: DataFrame) -> DataFrame:
    """Keep lines with a non-null ``product_name``, the lookup key for forecasts."""
    return history.filter(col("product_name").isNotNull())


def find_invalid_order_lines(orders: OrderTables) -> DataFrame:
    """Return orphaned or incomplete order lines, listing every failed check in ``problems``."""
    headers = orders.order_headers.select(
        col("id").alias("order_id"), isnull("order_date").alias("no_date")
    )
    products = orders.products.select(
        col("id").alias("product_id"), isnull("product_name").alias("no_name")
    )
    checks = {
        "no_order": isnull("no_date"),
        "no_product": isnull("no_name"),
        "no_date": col("no_date"),
        "no_name": col("no_name"),
        "no_quantity": isnull("quantity"),
    }
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in checks.items())
    )
    lines = join_table(orders.order_details, headers, ["order_id"], "left")
    return (
        join_table(
            lines, products, ["product_id"], "left", key_source=orders.order_details
        )
        .filter(failed_checks != "")
        .select(
            col("id").alias("order_detail_id"),
            "order_id",
            "product_id",
            "quantity",
            split(failed_checks, ",").alias("problems"),
        )
    )


def get_earliest_lines(history: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` lines of the history as a preview, numbered from 1."""
    first_lines = history.orderBy(*line_sort_key()).limit(n)
    line_no = row_number().over(Window.orderBy(*line_sort_key()))
    return first_lines.select(line_no.alias("line_no"), *HISTORY_COLUMNS)


def build_history_features(history: DataFrame) -> DataFrame:
    """Compute one-step features for each named line from that line and the previous two."""
    lines = add_lags(
        filter_named_lines(history),
        ["product_name"],
        line_sort_key(),
        "quantity",
        WINDOW_SIZE - 1,
    )
    return add_partial_window_features(lines).select(
        *HISTORY_COLUMNS, *HISTORY_FEATURES
    )


def get_recent_history(history: DataFrame) -> DataFrame:
    """Return each product's last three lines, ranked by ``recency`` (1 is the last line)."""
    return get_last_n_rows(
        filter_named_lines(history), ["product_name"], line_sort_key(), WINDOW_SIZE
    )


def build_latest_features(history: DataFrame) -> DataFrame:
    """Compute each product's last ``build_history_features`` row from only its last three lines."""
    product_window = Window.partitionBy("product_name").orderBy(desc("recency"))
    lines = get_recent_history(history).withColumns(
        lag_columns("quantity", product_window, WINDOW_SIZE - 1)
    )
    last_lines = lines.filter(col("recency") == 1)
    return add_partial_window_features(last_lines).select(
        *HISTORY_COLUMNS, *HISTORY_FEATURES
    )


def get_recent_quantities(history: DataFrame) -> DataFrame:
    """Return each product's last three quantities, oldest first, to seed a recursive forecast."""
    return collect_last_quantities(
        filter_named_lines(history), "product_name", line_sort_key()
    )


def get_quantities_as_of_date(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the recent quantities as of the end of each ``request_date`` in ``requests``.

    Only a day's last three lines can affect the result, so the history is first reduced to three
    lines per product and day. Requests are then unioned and sorted with them to avoid a range join.
    """
    dated_lines = filter_named_lines(history).dropna(subset=["order_date"])
    last_daily_lines = get_last_n_rows(
        dated_lines.withColumn("day", to_date("order_date")),
        ["product_name", "day"],
        ["order_date", "order_detail_id"],
        WINDOW_SIZE,
    ).select("product_name", "day", "recency", "quantity")
    request_keys = requests.select(
        "product_name", col("request_date").alias("day"), lit(0).alias("recency")
    ).distinct()

    is_request = col("recency") == 0
    product_window = Window.partitionBy("product_name")
    trailing_window = product_window.orderBy(
        is_request, "day", desc("recency")
    ).rowsBetween(1 - WINDOW_SIZE, 0)
    as_of_window = product_window.orderBy("day", desc("recency"))
    trailing_quantities = collect_list(struct("quantity")).over(trailing_window)[
        "quantity"
    ]
    return (
        last_daily_lines.unionByName(request_keys, allowMissingColumns=True)
        .withColumn("tail", when(~is_request, trailing_quantities))
        .withColumn("quantities", last("tail", ignorenulls=True).over(as_of_window))
        .filter(is_request & col("quantities").isNotNull())
        .select("product_name", col("day").alias("request_date"), "quantities")
    )


def get_quantities_as_of_timestamp(
    history: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the recent quantities and ``last_detail_id`` as of each request's ``received_at``.

    The cutoff is inclusive. A distributed sort of lines and requests together gives each request
    the number of preceding lines for its product, and scales to histories of any length.
    """
    request_keys = requests.select(
        "product_name", col("received_at").alias("order_date")
    ).distinct()
    events = history.unionByName(request_keys, allowMissingColumns=True)
    events = checkpoint(events.dropna(subset=["product_name", "order_date"]))
    is_request = isnull("order_detail_id")
    order_cols = ["order_date", is_request, "order_detail_id"]
    numbered_events = checkpoint(
        add_running_total(
            events, ["product_name"], order_cols, (~is_request).cast("int"), "line_no"
        )
    )
    lookup_keys = numbered_events.filter(is_request).select(
        "product_name",
        col("order_date").alias("received_at"),
        explode(sequence(col("line_no") - WINDOW_SIZE + 1, "line_no")).alias("line_no"),
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "quantity")))
    return (
        join_table(
            lookup_keys,
            numbered_events.filter(~is_request),
            ["product_name", "line_no"],
        )
        .groupBy("product_name", "received_at")
        .agg(
            sorted_lines["quantity"].alias("quantities"),
            max_by("order_detail_id", "line_no").alias("last_detail_id"),
        )
    )


def aggregate_daily_orders(history: DataFrame) -> DataFrame:
    """Aggregate line count and quantity per product and ``order_day``, skipping incomplete lines."""
    return (
        history.dropna(subset=["order_date", "product_name", "quantity"])
        .groupBy("product_name", to_date("order_date").alias("order_day"))
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("quantity"))
    )


def build_order_panel_features(
    history: DataFrame, more_than: int = FREQUENT_LINE_THRESHOLD
) -> DataFrame:
    """Build a dense daily demand panel with training features for frequently ordered products."""
    order_to_sales_cols = {"product_name": "product", "order_day": "sale_date"}
    daily_orders = checkpoint(
        aggregate_daily_orders(history).withColumnsRenamed(order_to_sales_cols)
    )
    total_lines = F.sum("line_count").over(Window.partitionBy("product"))
    frequent_orders = daily_orders.withColumn("lines", total_lines).filter(
        col("lines") > more_than
    )
    panel = fill_zero_demand(
        densify(frequent_orders, *get_calendar_span(daily_orders), values=["quantity"])
    )
    features = drop_warmup(add_rolling_features(panel))
    key_cols = [
        col(sales_col).alias(order_col)
        for order_col, sales_col in order_to_sales_cols.items()
    ]
    return features.select(*key_cols, "quantity", *HISTORY_FEATURES)


def match_requests(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Return each request entry's history statistics and, if matched, its index in the response."""
    history_stats = (
        filter_named_lines(history)
        .groupBy("product_name")
        .agg(count("*").alias("lines"), F.max("order_date").alias("last_order_date"))
    )
    entries = entries.select("request_id", "entry_no", "product_name")
    # A request's entries come from a single source row, so they fit in one task.
    request_window = Window.partitionBy("request_id").orderBy("entry_no")
    is_matched = col("lines").isNotNull()
    return join_lookup(
        entries, history_stats, ["product_name"], "left", is_costly=True
    ).select(
        *entries.columns,
        coalesce("lines", lit(0)).alias("history_lines"),
        is_matched.alias("is_matched"),
        "last_order_date",
        when(is_matched, count("lines").over(request_window) - 1)
        .cast("int")
        .alias("answer_no"),
    )


def _join_order_headers(orders: OrderTables) -> DataFrame:
    lines = orders.order_details.withColumnRenamed("id", "order_detail_id")
    return join_table(
        lines, orders.order_headers.withColumnRenamed("id", "order_id"), ["order_id"]
    )


def _get_product_lookup(orders: OrderTables) -> DataFrame:
    return orders.products.withColumnRenamed("id", "product_id")
