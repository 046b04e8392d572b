"""Prediction accuracy metrics and error analysis.

Scored rows have ``product``, ``sale_date``, ``quantity`` and ``prediction`` columns.
``group_cols`` identifies a training run; if it is empty, all rows are treated as a single run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    lag,
    sort_array,
    struct,
    try_divide,
    when,
)

from abasto.functions import metrics
from abasto.functions.numeric import clip_at_zero, round_to_units
from abasto.operators.ordering import add_row_numbers
from abasto.operators.quantiles import exact_quantiles
from abasto.operators.skew import join_lookup

# Error class labels, in order of precedence.
WITHIN_MARGIN = "Dentro del margen de ±1 unidad"
OUTLIER = "Outlier por cantidad extrema"
POOR = "Mala predicción (Error Relativo Alto)"
ACCEPTABLE = "Predicción aceptable"

# Classification thresholds: absolute error in units, per-run error quantile and relative error.
UNIT_MARGIN = 1.0
OUTLIER_QUANTILE = 0.95
RELATIVE_ERROR_THRESHOLD = 0.5
# Added to the actual quantity so that relative error is defined on zero-demand days.
RELATIVE_EPSILON = 1e-5


def get_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Drop rows with a null quantity or prediction, deduplicate, and add error columns."""
    return add_errors(
        predictions_df.dropna(subset=["quantity", "prediction"]).distinct()
    )


def add_errors(scored_df: DataFrame) -> DataFrame:
    """Clip ``prediction`` at 0 and add ``predicted_units``, ``abs_error`` and ``rel_error``."""
    predicted_units = round_to_units(col("prediction"))
    abs_error = F.abs(col("quantity") - predicted_units)
    return scored_df.withColumns(
        {
            "prediction": clip_at_zero(col("prediction")),
            "predicted_units": predicted_units,
            "abs_error": abs_error,
            "rel_error": try_divide(abs_error, col("quantity") + RELATIVE_EPSILON),
        }
    )


def error_threshold(
    errors_df: DataFrame,
    group_cols: Sequence[str] = (),
    quantile: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """Compute the exact ``quantile`` of absolute error for each run."""
    return exact_quantiles(
        errors_df, "abs_error", {"error_threshold": quantile}, group_cols
    )


def classify_errors(
    errors_df: DataFrame,
    group_cols: Sequence[str] = (),
    quantile: float = OUTLIER_QUANTILE,
    relative_threshold: float = RELATIVE_ERROR_THRESHOLD,
) -> DataFrame:
    """Add the run's ``error_threshold`` and each row's ``error_class``."""
    thresholds_df = error_threshold(errors_df, group_cols, quantile)
    if group_cols:
        errors_df = join_lookup(errors_df, thresholds_df, group_cols)
    else:
        errors_df = errors_df.withColumn("error_threshold", thresholds_df.scalar())
    return errors_df.withColumn(
        "error_class",
        when(col("abs_error") <= UNIT_MARGIN, WITHIN_MARGIN)
        .when(col("abs_error") > col("error_threshold"), OUTLIER)
        .when(col("rel_error") > relative_threshold, POOR)
        .otherwise(ACCEPTABLE),
    )


def summarize_error_classes(
    classified_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, row share and total absolute error per run and error class."""
    run_row_count = F.sum("row_count").over(Window.partitionBy(*group_cols))
    return (
        classified_df.groupBy(*group_cols, "error_class", "error_threshold")
        .agg(count("*").alias("row_count"), F.sum("abs_error").alias("total_abs_error"))
        .select(
            *group_cols,
            "error_class",
            "row_count",
            (col("row_count") / run_row_count).alias("row_share"),
            "total_abs_error",
            "error_threshold",
        )
    )


def compute_accuracy_metrics(
    errors_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``r2``, ``mae`` and ``smape`` per group from rounded predictions."""
    actual_and_predicted = col("quantity"), col("predicted_units")
    return errors_df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        metrics.r2(*actual_and_predicted).alias("r2"),
        metrics.mae(*actual_and_predicted).alias("mae"),
        metrics.smape(*actual_and_predicted).alias("smape"),
    )


def compute_product_accuracy(
    errors_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy metrics per product, with ``worst_rank`` 1 for the run's highest MAE."""
    metrics_df = compute_accuracy_metrics(errors_df, [*group_cols, "product"])
    return add_row_numbers(
        metrics_df, group_cols, [-col("mae"), "product"], "worst_rank"
    )


def collect_actual_vs_predicted(
    errors_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect each product's daily actuals and predictions into sorted ``points`` for charting."""
    point = struct("sale_date", "quantity", "predicted_units")
    return errors_df.groupBy(*group_cols, "product").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        sort_array(collect_list(point)).alias("points"),
    )


def compare_to_naive_baseline(
    errors_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare each run's MAE with a naive forecast that repeats the previous day's demand.

    Rows with no observation for the previous calendar day are excluded.
    """
    product_window = Window.partitionBy(*group_cols, "product").orderBy("sale_date")
    is_consecutive = date_diff("sale_date", lag("sale_date").over(product_window)) == 1
    naive_error = when(
        is_consecutive, F.abs(col("quantity") - lag("quantity").over(product_window))
    )
    product_errors_df = (
        errors_df.withColumn("naive_error", naive_error)
        .dropna(subset=["naive_error"])
        .groupBy(*group_cols, "product")
        .agg(
            count("*").alias("days"),
            F.sum("abs_error").alias("model"),
            F.sum("naive_error").alias("naive"),
        )
    )

    def compute_mae(total_error_col: str) -> Column:
        return F.sum(total_error_col) / F.sum("days")

    return product_errors_df.groupBy(*group_cols).agg(
        F.sum("days").alias("row_count"),
        compute_mae("model").alias("model_mae"),
        compute_mae("naive").alias("naive_mae"),
        try_divide(compute_mae("model"), compute_mae("naive")).alias("mae_ratio"),
        count("*").alias("product_count"),
        count_if(col("model") < col("naive")).alias("products_better"),
    )


def compute_accuracy_by_horizon(backtest_df: DataFrame) -> DataFrame:
    """Compute forecast error per horizon ``step``, excluding rows with no actual quantity."""
    actual_and_predicted = col("actual_quantity"), col("predicted_quantity")
    return (
        backtest_df.dropna(subset=["actual_quantity"])
        .groupBy("step")
        .agg(
            count("*").alias("forecast_count"),
            avg("predicted_quantity").alias("mean_predicted"),
            avg("actual_quantity").alias("mean_actual"),
            metrics.mae(*actual_and_predicted).alias("mae"),
            metrics.smape(*actual_and_predicted).alias("smape"),
        )
    )
