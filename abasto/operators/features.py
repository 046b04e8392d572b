"""The demand model's six history features, in their three variants.

The training variant is computed by ``add_rolling_features``, the one-step variant by
``add_partial_window_features`` and the recursive variant by ``add_initial_forecast_features``.

=============  ======================  =======================  ========================
               training                one-step                 recursive
=============  ======================  =======================  ========================
row grain      a day, zero-filled      an order line            a line, then a forecast
lag            the previous day        the previous line        the last value
short history  null                    partial window           partial window
stddev         sample                  sample, 0 for one value  population
log features   statistics of the logs  logs of the statistics   logs of the statistics
=============  ======================  =======================  ========================
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    element_at,
    inline,
    isnull,
    lit,
    log1p,
    min_by,
    sort_array,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from abasto.errors import InputError
from abasto.functions.numeric import array_stddev_pop, array_mean, log1p_or_zero
from abasto.functions.rolling import (
    lag_columns,
    lagged,
    rolling_mean,
    rolling_mean_partial,
    rolling_std,
    rolling_std_partial,
    trailing_values,
)
from abasto.operators.ordering import SortKey, get_last_n_rows
from abasto.operators.sales import HOLDOUT_DAYS

# Default number of values in the rolling window; training can override it.
WINDOW_SIZE = 3

TRAIN = "train"
HOLDOUT = "holdout"


def get_numeric_feature_names(window: int = WINDOW_SIZE) -> tuple[str, ...]:
    """Return the names of the price and the six history features, such as ``log_mean_3``."""
    history_names = "lag_1", f"mean_{window}", f"std_{window}"
    return "unit_price", *history_names, *(f"log_{name}" for name in history_names)


NUMERIC_FEATURES = get_numeric_feature_names()
HISTORY_FEATURES = NUMERIC_FEATURES[1:]
CATEGORICAL_FEATURES = ("product", "weekday", "season")
_BASE_COLUMNS = (
    "product",
    "sale_date",
    "split",
    "quantity",
    "unit_price",
    "weekday",
    "season",
)


def add_time_split(panel: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add a ``split`` column: holdout for the panel's last ``holdout_days`` days, otherwise train.

    All products in a panel end on the same date, so no global aggregation is needed to find it.
    """
    # Use the same ordering as the rolling features so that both share one sort.
    window_spec = Window.partitionBy("product").orderBy("sale_date")
    full_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_date = F.max("sale_date").over(full_window)
    is_train = col("sale_date") <= date_sub(last_date, holdout_days)
    return panel.withColumn("split", when(is_train, TRAIN).otherwise(HOLDOUT))


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)


def filter_holdout_rows(df: DataFrame) -> DataFrame:
    """Return the rows held out for evaluation."""
    return df.filter(col("split") == HOLDOUT)


def add_rolling_features(
    daily_df: DataFrame,
    keys: Sequence[str] = ("product",),
    include_current: bool = True,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Add the lag, rolling mean and sample standard deviation of quantity and log quantity.

    ``keys`` identify a series, which must have no date gaps. The rolling features are null until
    ``window`` days are available.
    """
    if window < 2:
        raise InputError("A rolling window must cover at least two days")
    offset = 0 if include_current else 1
    window_spec = Window.partitionBy(*keys).orderBy("sale_date")
    lags, features = {}, {}
    for prefix in ("", "log_"):
        column = f"{prefix}quantity"
        window_values = trailing_values(column, window, offset)
        lags |= lag_columns(column, window_spec, window - 1 + offset)
        features[f"{prefix}lag_1"] = lagged(column, 1)
        features[f"{prefix}mean_{window}"] = rolling_mean(window_values)
        features[f"{prefix}std_{window}"] = rolling_std(window_values)
    return daily_df.withColumns(lags).withColumns(features).drop(*lags)


def add_partial_window_features(order_lines: DataFrame) -> DataFrame:
    """Add one-step features to order lines that already have the ``lag_columns`` for quantity."""
    window_values = trailing_values("quantity", WINDOW_SIZE)
    return order_lines.withColumns(
        {
            "lag_1": lagged("quantity", 1),
            "mean_3": rolling_mean_partial(window_values),
            "std_3": rolling_std_partial(window_values),
        }
    ).withColumns(
        {
            "log_lag_1": log1p(zeroifnull("lag_1")),
            "log_mean_3": log1p("mean_3"),
            "log_std_3": log1p("std_3"),
        }
    )


def add_initial_forecast_features(state: DataFrame) -> DataFrame:
    """Add the features for the first step of a recursive forecast from the ``quantities`` array."""
    return (
        state.withColumns(
            {"lag_1": element_at("quantities", -1), "mean_3": array_mean("quantities")}
        )
        .withColumn("std_3", array_stddev_pop("quantities", col("mean_3")))
        .withColumns(
            {
                "log_lag_1": log1p("lag_1"),
                "log_mean_3": log1p("mean_3"),
                "log_std_3": log1p_or_zero("std_3"),
            }
        )
    )


def drop_warmup(df: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Drop the warm-up rows, whose rolling window is incomplete."""
    return df.filter(col(f"mean_{window}").isNotNull())


def build_training_features(
    panel: DataFrame,
    holdout_days: int = HOLDOUT_DAYS,
    include_current: bool = True,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Build the feature rows for training and evaluation, dropping days with no price.

    By default each split has its own warm-up and the rolling windows include the current day. This
    matches how the stored models were trained, but it leaks the label and inflates holdout scores.
    With ``include_current=False``, features use only earlier days and can span the split boundary.
    """
    keys = ["product", "split"] if include_current else ["product"]
    df = add_rolling_features(
        add_time_split(panel, holdout_days), keys, include_current, window
    )
    priced_df = drop_warmup(df, window).filter(col("unit_price").isNotNull())
    return priced_df.select(*_BASE_COLUMNS, *get_numeric_feature_names(window)[1:])


def build_leak_free_features(
    panel: DataFrame, holdout_days: int = HOLDOUT_DAYS, window: int = WINDOW_SIZE
) -> DataFrame:
    """Build training rows whose features depend only on the preceding ``window`` days."""
    return build_training_features(
        panel, holdout_days, include_current=False, window=window
    )


def collect_last_quantities(
    df: DataFrame, key: str, order_by: SortKey, *extra_cols: str
) -> DataFrame:
    """Collect the last ``WINDOW_SIZE`` quantities per ``key`` into ``quantities``, oldest first.

    Nulls are preserved. The values of ``extra_cols`` come from the latest row.
    """
    oldest_first = sort_array(collect_list(struct("recency", "quantity")), asc=False)
    return (
        get_last_n_rows(df, [key], order_by, WINDOW_SIZE)
        .groupBy(key)
        .agg(
            oldest_first["quantity"].alias("quantities"),
            *(min_by(name, "recency").alias(name) for name in extra_cols),
        )
    )


def describe_features(df: DataFrame, source: str) -> DataFrame:
    """Return one row per history feature with its row and null counts, mean, stddev and range."""
    summaries = [
        struct(
            lit(source).alias("source"),
            lit(name).alias("feature"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            avg(name).alias("mean_value"),
            stddev_pop(name).alias("std_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in HISTORY_FEATURES
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
