"""One-step and recursive forecasts.

A recursive forecast is sequential in time but independent across series. Each series is therefore
one row, to which the model adds a ``path`` array of daily quantities. The flat, nested and total
views derive from that array without another shuffle. Flat views process long paths in slices.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    to_date,
    to_json,
    transform,
    when,
)

from abasto.functions.numeric import array_sum, clip_at_zero, round_forecast
from abasto.functions.packs import base_name
from abasto.functions.rolling import lag_columns, trailing_values
from abasto.models import kernels
from abasto.models.ensemble import SLICE_DAYS, Ensemble, forecast_series
from abasto.operators.features import WINDOW_SIZE, collect_last_quantities
from abasto.operators.frames import SizedCheckpoint
from abasto.operators.orders import (
    aggregate_daily_orders,
    build_history_tail,
    build_latest_features,
    get_quantities_as_of_date,
    get_recent_history,
    get_recent_quantities,
)
from abasto.operators.panel import build_panel_tail, build_panel_with_modal_price
from abasto.operators.sales import FREQUENT_LINE_THRESHOLD
from abasto.operators.skew import join_lookup
from abasto.session import checkpoint, run_concurrently, get_shuffle_partitions
from abasto.sources.requests import explode_request_products
from abasto.sources.tables import OrderTables

ENTRY_KEY = ("request_id", "entry_no")
PRICE_PERCENTS = (80, 90, 100, 110, 120)
# A response is a single value, which Spark limits to 2 GiB; each forecast day takes up to 64 bytes.
MAX_RESPONSE_DAYS = 2**31 // 64


def forecast_latest(model: Ensemble, history: DataFrame) -> DataFrame:
    """Predict one value per product from its latest order line, at price 0 and without clipping."""
    inputs = build_latest_features(history).withColumn("unit_price", lit(0.0))
    return model.score(inputs, identity=False).select(
        "product_name",
        col("order_detail_id").alias("last_detail_id"),
        round_forecast(col("prediction")).alias("predicted_quantity"),
    )


def forecast_recursive(
    model: Ensemble,
    entries: DataFrame,
    state: DataFrame | SizedCheckpoint,
    on: Sequence[str] = ("product_name",),
) -> DataFrame:
    """Forecast the full ``path`` for each entry that has initial ``quantities`` in ``state``."""
    return model.forecast(_join_entries_to_state(entries, state, on))


def forecast_in_slices(
    model: Ensemble,
    entries: DataFrame,
    state: DataFrame | SizedCheckpoint,
    on: Sequence[str] = ("product_name",),
) -> DataFrame:
    """Forecast like ``forecast_recursive``, but return one row per path slice for flat views."""
    return model.forecast(
        _join_entries_to_state(entries, state, on), slice_days=SLICE_DAYS
    )


def forecast_moving_average(entries: DataFrame, orders: OrderTables) -> DataFrame:
    """Forecast like ``forecast_in_slices``, using a three-day moving average instead of a model."""
    valid_orders = orders._replace(
        order_details=orders.order_details.dropna(subset=["quantity"])
    )
    series = _join_entries_to_state(
        entries, get_recent_quantities(build_history_tail(valid_orders))
    )
    return forecast_series(series, kernels.moving_average, SLICE_DAYS)


def find_oversized_requests(
    requests: DataFrame,
    state: DataFrame | SizedCheckpoint,
    on: Sequence[str] = ("product_name",),
) -> DataFrame | None:
    """Find requests whose response is too large to nest in a single row.

    Returns their ``request_id`` and ``forecast_days``, or None if there are none. The decoded
    ``requests`` are scanned more than once, so they should be checkpointed.
    """
    requested_days = array_size("entries").cast("long") * col("days")
    candidates = requests.filter(requested_days > MAX_RESPONSE_DAYS)
    if candidates.isEmpty():
        return None
    matched_entries = join_lookup(
        explode_request_products(candidates), state, on, "semi"
    )
    sizes = matched_entries.groupBy("request_id").agg(
        F.sum("days").alias("forecast_days")
    )
    oversized = checkpoint(sizes.filter(col("forecast_days") > MAX_RESPONSE_DAYS))
    return None if oversized.isEmpty() else oversized


def explode_forecast_paths(
    forecasts: DataFrame, origin_col: str, *extra_cols: str
) -> DataFrame:
    """Explode each path into one row per ``step``, starting the day after ``origin_col``."""
    day = posexplode("path").alias("at", "predicted_quantity")
    step = expr("first_step + at")
    return forecasts.select(
        *extra_cols, "first_step", col(origin_col).alias("_origin"), day
    ).select(
        *extra_cols,
        step.alias("step"),
        date_add("_origin", step).alias("forecast_date"),
        "predicted_quantity",
    )


def flatten_forecasts(forecasts: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten forecasts to one row per entry and day."""
    return explode_forecast_paths(
        forecasts, "request_date", *ENTRY_KEY, "product_name", *extra_cols
    ).select(
        *ENTRY_KEY,
        "step",
        "product_name",
        "forecast_date",
        "predicted_quantity",
        *extra_cols,
    )


def sum_forecast_path(path: Column | str = "path") -> Column:
    """Sum a path's already rounded daily quantities and round the total."""
    return round_forecast(array_sum(path))


def nest_forecasts(forecasts: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the nested view of forecasts. Clients expect the product name in ``product_id``."""

    def build_daily_prediction(quantity: Column, index: Column) -> Column:
        forecast_date = date_add("request_date", index + 1).cast("string")
        return struct(forecast_date.alias("date"), quantity.alias("predicted_quantity"))

    return forecasts.select(
        *ENTRY_KEY,
        col("product_name").alias("product_id"),
        sum_forecast_path().alias("predicted_total"),
        transform("path", build_daily_prediction).alias("daily_predictions"),
        *extra_cols,
    )


def build_responses(accepted_requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Collect each accepted request's ``predictions`` in entry order; empty if no product matched.

    Each group is a single response, so its size is bounded by the size of the request.
    """
    prediction = struct("product_id", "predicted_total", "daily_predictions").alias(
        "prediction"
    )
    indexed_df = nest_forecasts(forecasts).select(
        "request_id", struct("entry_no", prediction).alias("placed")
    )
    return (
        indexed_df.unionByName(
            accepted_requests.select("request_id"), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(sort_array(collect_list("placed"))["prediction"].alias("predictions"))
    )


def render_responses(responses: DataFrame) -> DataFrame:
    """Serialise each client ``response`` to JSON, with product and day counts and the total."""
    day_counts = transform("predictions.daily_predictions", lambda days: size(days))
    return responses.select(
        "request_id",
        size("predictions").alias("products_answered"),
        array_sum(day_counts).cast("bigint").alias("forecast_days"),
        sum_forecast_path("predictions.predicted_total").alias("total_quantity"),
        to_json(struct("predictions")).alias("response"),
    )


def combine_history_and_forecast(
    model: Ensemble, entries: DataFrame, history: DataFrame
) -> DataFrame:
    """Combine each entry's recent order lines (steps -2 to 0) with its forecast (from step 1)."""
    recent_history = get_recent_history(history)
    actual_row = struct(
        (1 - col("recency")).alias("step"),
        lit("actual").alias("kind"),
        "order_detail_id",
        to_date("order_date").alias("series_date"),
        "quantity",
    )
    state = (
        recent_history.groupBy("product_name")
        .agg(sort_array(collect_list(actual_row)).alias("actuals"))
        .withColumn("quantities", col("actuals.quantity"))
    )

    def build_forecast_row(quantity: Column, index: Column) -> Column:
        step = col("first_step") + index
        return struct(
            step.alias("step"),
            lit("forecast").alias("kind"),
            lit(None).cast("bigint").alias("order_detail_id"),
            date_add("request_date", step).alias("series_date"),
            quantity.alias("quantity"),
        )

    actuals = F.filter("actuals", lambda _: col("first_step") == 1)
    series = concat(actuals, transform("path", build_forecast_row))
    return (
        forecast_in_slices(model, entries, state)
        .select(*ENTRY_KEY, "product_name", inline(series))
        .select(
            *ENTRY_KEY,
            "step",
            "product_name",
            "kind",
            "order_detail_id",
            "series_date",
            "quantity",
        )
    )


def replay_requests(
    model: Ensemble, entries: DataFrame, history: DataFrame
) -> DataFrame:
    """Backtest daily forecasts against actuals, using only orders known as of each request date.

    ``actual_quantity`` is null for dates after the end of the history.
    """
    entries, history = run_concurrently(
        entries.sparkSession,
        [partial(checkpoint, entries), partial(checkpoint, history)],
    )
    state = get_quantities_as_of_date(history, entries)
    forecasts = forecast_in_slices(
        model, entries, state, on=["product_name", "request_date"]
    )
    daily = flatten_forecasts(forecasts)
    actuals = aggregate_daily_orders(history).select(
        "product_name", col("order_day").alias("forecast_date"), "quantity"
    )
    last_date = history.agg(to_date(F.max("order_date"))).scalar()
    actual_qty = when(col("forecast_date") <= last_date, coalesce("quantity", lit(0.0)))
    joined = join_lookup(
        daily, actuals, ["product_name", "forecast_date"], "left", is_costly=True
    )
    return joined.select(*daily.columns, actual_qty.alias("actual_quantity"))


def forecast_panel(model: Ensemble, panel: DataFrame, days: int) -> DataFrame:
    """Forecast each product in a daily panel ``days`` days ahead at its last day's price.

    History, product and calendar features match leak-free training, which requires three days.
    """
    state = collect_last_quantities(
        panel, "product", ["sale_date"], "sale_date", "unit_price"
    )
    forecasts = _forecast_next_days(
        model, state.filter(size("quantities") == WINDOW_SIZE), days
    )
    return explode_forecast_paths(forecasts, "origin", "product")


def forecast_catalog(
    model: Ensemble,
    sales: DataFrame,
    days: int = 30,
    more_than: int = FREQUENT_LINE_THRESHOLD,
) -> DataFrame:
    """Forecast the next ``days`` days for every modelled product at its modal price."""
    tail = build_panel_tail(sales, WINDOW_SIZE, more_than)
    return forecast_panel(
        model, tail.withColumn("unit_price", col("modal_price")), days
    )


def forecast_demand_intervals(
    model: Ensemble,
    sales: DataFrame,
    days: int = 7,
    tail_percent: int = 5,
    more_than: int = FREQUENT_LINE_THRESHOLD,
) -> DataFrame:
    """Forecast each modelled product's total over ``days`` days, with a prediction interval.

    The forecast is backtested from every earlier day in the panel. Its residuals, with
    ``tail_percent`` percent trimmed from each tail, give the interval around the latest forecast.
    A product has at most one residual per calendar day, so they fit in a single array.
    """
    window_spec = Window.partitionBy("product").orderBy("sale_date")
    horizon = window_spec.rowsBetween(1, days)
    window_values = trailing_values("quantity", WINDOW_SIZE)
    actual_total = when(
        count("*").over(horizon) == days, F.sum("quantity").over(horizon)
    )
    origins = (
        _repartition_series(build_panel_with_modal_price(sales, more_than), "product")
        .withColumns(
            {
                "sold": actual_total,
                **lag_columns("quantity", window_spec, WINDOW_SIZE - 1),
            }
        )
        .filter(window_values[0].isNotNull())
        .withColumns(
            {"unit_price": col("modal_price"), "quantities": array(*window_values)}
        )
        .select("product", "sale_date", "unit_price", "quantities", "sold")
    )
    product_forecasts = (
        _forecast_next_days(model, origins, days)
        .withColumn("total", sum_forecast_path())
        .groupBy("product")
        .agg(
            max_by("total", "origin").alias("predicted_total"),
            count("sold").alias("error_count"),
            sort_array(collect_list(col("sold") - col("total"))).alias("errors"),
        )
    )

    def get_bound(percent: int) -> Column:
        error = get(
            "errors", expr(f"cast((error_count * {percent} + 99) div 100 - 1 as int)")
        )
        return clip_at_zero(col("predicted_total") + error)

    bounds = {
        "low_total": get_bound(tail_percent),
        "high_total": get_bound(100 - tail_percent),
    }
    return product_forecasts.withColumns(bounds).drop("errors")


def forecast_with_training_features(
    model: Ensemble, entries: DataFrame, panel: DataFrame
) -> DataFrame:
    """Forecast like ``forecast_in_slices``, but with the features the model was trained on.

    Entries are joined on base name. Each starts from the panel's three days up to the request date,
    or the last three if the panel ends earlier. A null, zero or negative price is not a valid
    selling price, so it falls back to the panel's price on the last of those days.
    """
    window_spec = Window.partitionBy("product").orderBy("sale_date")
    panel = checkpoint(
        panel.withColumns(lag_columns("quantity", window_spec, WINDOW_SIZE - 1))
    )
    join_keys = {
        "product": base_name(col("product_name")),
        "sale_date": least("request_date", panel.agg(F.max("sale_date")).scalar()),
    }
    entries = checkpoint(entries.withColumns(join_keys))
    window_values = trailing_values("quantity", WINDOW_SIZE)
    state = (
        panel.filter(window_values[0].isNotNull())
        .join(entries.select(*join_keys).distinct(), list(join_keys))
        .select(*join_keys, "unit_price", array(*window_values).alias("quantities"))
    )
    price = when(col("price") > 0, col("price")).otherwise(col("unit_price"))
    matched_entries = _repartition_series(
        join_lookup(entries, state, list(join_keys)), *ENTRY_KEY
    )
    inputs = matched_entries.withColumns(
        {"unit_price": price, "origin": col("request_date")}
    )
    return model.forecast(inputs, as_trained=True, slice_days=SLICE_DAYS)


def forecast_price_scenarios(
    model: Ensemble,
    history: DataFrame,
    summary: DataFrame,
    price_percents: Sequence[int] = PRICE_PERCENTS,
    days: int = 7,
) -> DataFrame:
    """Forecast product demand and revenue over ``days`` days at percentages of the modal price."""
    prices = summary.select(
        col("product").alias("product_name"), "modal_price"
    ).dropna()
    series = (
        _repartition_series(
            get_recent_quantities(history).join(prices, "product_name"), "product_name"
        )
        .withColumn("price_percent", explode(lit(list(price_percents))))
        .withColumn("unit_price", col("modal_price") * col("price_percent") / 100)
        .withColumn("days", lit(days))
    )
    return model.forecast(series).select(
        "product_name",
        "price_percent",
        col("unit_price").alias("price"),
        sum_forecast_path().alias("predicted_total"),
        (col("unit_price") * sum_forecast_path()).alias("predicted_revenue"),
    )


def _join_entries_to_state(
    entries: DataFrame,
    state: DataFrame | SizedCheckpoint,
    on: Sequence[str] = ("product_name",),
) -> DataFrame:
    series = _repartition_series(
        join_lookup(entries, state, on, is_costly=True), *ENTRY_KEY
    )
    return series.withColumn("unit_price", col("price"))


def _forecast_next_days(model: Ensemble, state: DataFrame, days: int) -> DataFrame:
    """Forecast the days after ``sale_date`` from the trailing ``quantities`` up to that date."""
    horizon_cols = {"origin": col("sale_date"), "days": lit(days)}
    series = state.withColumns({**horizon_cols, "season": lit(None).cast("string")})
    return model.forecast(series, as_trained=True)


def _repartition_series(series: DataFrame, *keys: str) -> DataFrame:
    """Repartition explicitly rather than by size, since series rows are small but compute-heavy."""
    return series.repartition(get_shuffle_partitions(series.sparkSession), *keys)
