"""Single-pass, bounded-memory approximate aggregations using mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from abasto.operators.cleaning import (
    DEFAULT_RULES,
    add_fences,
    drop_incomplete,
    parse_sales_lines,
)
from abasto.operators.evaluation import OUTLIER_QUANTILE
from abasto.operators.sales import drop_null_products

# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
# 2 ** 14 buckets give distinct counts a standard error of about 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a normalized rank error of about 1 / 5,000.
KLL_SIZE = 16_384
# Per-task sketches are first merged into this many partial sketches, so no task merges them all.
_NUM_PARTIAL_SKETCHES = 1024


def approx_quantity_fences(
    raw_sales: DataFrame, multiplier: float = DEFAULT_RULES.iqr_multiplier
) -> DataFrame:
    """Estimate quantity quartiles and IQR fences from complete lines, without interpolation."""
    partial_sketches = _group_by_bucket(
        drop_incomplete(parse_sales_lines(raw_sales))
    ).agg(
        count("*").alias("lines"),
        kll_sketch_agg_double("quantity", KLL_SIZE).alias("sketch"),
    )
    line_count = zeroifnull(F.sum("lines"))
    merged_sketch = kll_merge_agg_double("sketch", KLL_SIZE)
    quartiles = (
        when(
            line_count > 0, kll_sketch_get_quantile_double(merged_sketch, lit(quantile))
        ).alias(name)
        for name, quantile in (("q1", 0.25), ("q3", 0.75))
    )
    estimates = partial_sketches.agg(line_count.alias("line_count"), *quartiles)
    return add_fences(estimates, multiplier)


def approx_error_threshold(
    errors: DataFrame,
    group_cols: Sequence[str] = (),
    quantile: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """Estimate the given ``quantile`` of absolute error for each run, keyed by ``group_cols``."""
    return errors.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        percentile_approx("abs_error", quantile, RANK_ACCURACY).alias(
            "error_threshold"
        ),
    )


def approx_distinct_products(sales: DataFrame) -> DataFrame:
    """Estimate the number of distinct products sold per month and overall (period ``all``)."""
    monthly_sketches = (
        _group_by_bucket(
            drop_null_products(sales).withColumn("month", trunc("sale_date", "month")),
            "month",
        )
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg(xxhash64("product"), HLL_PRECISION).alias("sketch"),
        )
        .groupBy("month")
        .agg(
            F.sum("lines").alias("line_count"), hll_union_agg("sketch").alias("sketch")
        )
    )
    monthly_estimates = monthly_sketches.select(
        format_string("%04d-%02d", year("month"), month("month")).alias("sale_period"),
        "line_count",
        hll_sketch_estimate("sketch").alias("product_estimate"),
    )
    overall_estimate = monthly_sketches.agg(
        lit("all"),
        coalesce(F.sum("line_count"), lit(0)),
        hll_sketch_estimate(hll_union_agg("sketch")),
    )
    return monthly_estimates.union(overall_estimate)


def approx_frequent_products(sales: DataFrame, support: float = 0.002) -> DataFrame:
    """Return every product whose fraction of lines exceeds ``support``, and none below half of it.

    A frequent-items sketch of m slots has an error below 3.5 / m of all lines. It is sized for an
    error below ``support / 5``, and the filter threshold is ``0.75 * support``.
    """
    num_candidates = math.ceil(2 / support)
    sketch_size = math.ceil(20 / support)
    sketch = expr(f"approx_top_k_accumulate(product, {sketch_size})")
    top_products = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {num_candidates})"
    )
    return (
        _group_by_bucket(drop_null_products(sales))
        .agg(sketch.alias("sketch"), count("*").alias("lines"))
        # Group by a constant so that empty input, with no sketches to combine, produces no rows.
        .groupBy(lit("all"))
        .agg(top_products.alias("busiest"), F.sum("lines").alias("total_lines"))
        .select(inline("busiest").alias("product", "line_estimate"), "total_lines")
        .filter(col("line_estimate") > col("total_lines") * (0.75 * support))
    )


def _group_by_bucket(df: DataFrame, *keys: str) -> GroupedData:
    bucketed = df.withColumn("part", spark_partition_id() % _NUM_PARTIAL_SKETCHES)
    return bucketed.groupBy("part", *keys)
