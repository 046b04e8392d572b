"""DuckDB SQL reference implementations of the demand queries."""

from abasto.queries.cleaning_sql import CLEAN_SALES, NULL_MARKERS, season_label, weekday

HISTORY_FEATURES = "lag_1, mean_3, std_3, log_lag_1, log_mean_3, log_std_3"
NUMERIC_FEATURE_NAMES = (
    "['unit_price', 'lag_1', 'mean_3', 'std_3', 'log_lag_1', 'log_mean_3', 'log_std_3']"
)


def log1p_or_default(value: str, default: str) -> str:
    """Return a SQL expression for ln(1 + value), or ``default`` where that is undefined."""
    return f"CASE WHEN {value} > -1 THEN ln(1 + {value}) ELSE {default} END"


def sample_stddev(values: str) -> str:
    """Return a SQL expression for the sample standard deviation of a list.

    The result is exactly 0 if the list has fewer than two distinct values.
    """
    return f"if(list_min({values}) < list_max({values}), list_stddev_samp({values}), 0)"


def add_rolling_features(relation: str, partition_by: str, frame: str) -> str:
    """Return SQL that adds lag and rolling features, dropping rows with an incomplete window."""
    return f"""
SELECT *, list_avg(plain) AS mean_3, {sample_stddev("plain")} AS std_3,
    list_avg(logs) AS log_mean_3, {sample_stddev("logs")} AS log_std_3
FROM (
    SELECT *, lag(quantity) OVER series AS lag_1, lag(log_quantity) OVER series AS log_lag_1,
        list(quantity) OVER (series ROWS BETWEEN {frame}) AS plain,
        list(log_quantity) OVER (series ROWS BETWEEN {frame}) AS logs
    FROM {relation} WINDOW series AS (PARTITION BY {partition_by} ORDER BY sale_date))
WHERE len(plain) = 3"""


def _summarize_products(sales: str) -> str:
    return f"""
SELECT product,
    first(unit_price ORDER BY unit_price IS NULL, lines DESC, unit_price) AS modal_price,
    sum(lines)::BIGINT AS line_count, line_count > 275 AS is_frequent
FROM (SELECT product, unit_price, count(*) AS lines FROM {sales} GROUP BY ALL)
WHERE product IS NOT NULL GROUP BY product"""


def _aggregate_daily_totals(sales: str) -> str:
    return f"""
SELECT product, sale_date, count(*) AS line_count, sum(quantity) AS quantity,
    avg(unit_price) AS unit_price
FROM {sales} WHERE product IS NOT NULL GROUP BY product, sale_date"""


def build_panel(sales: str) -> str:
    """Return SQL that builds the demand panel from the ``sales`` relation."""
    return f"""
WITH lines AS (FROM {sales}),
daily AS ({_aggregate_daily_totals("lines")}),
grid AS (
    SELECT product, modal_price, unnest((
        SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM daily))::DATE
        AS sale_date
    FROM ({_summarize_products("lines")}) WHERE is_frequent)
SELECT product, coalesce(quantity, 0) AS quantity, coalesce(unit_price, modal_price) AS unit_price,
    sale_date, {weekday("sale_date")} AS weekday, {season_label("sale_date")} AS season,
    {log1p_or_default("quantity", "0")} AS log_quantity
FROM grid LEFT JOIN daily USING (product, sale_date)"""


PRODUCT_SUMMARY = _summarize_products("sales_history")

HISTORY_PROFILE = f"""
SELECT *, last_date - 30 AS cutoff_date,
    coalesce(frequent_products * (last_date - first_date + 1), 0) AS panel_rows
FROM (
    SELECT count(*) AS line_count, count(*) - count(product) AS unnamed_lines,
        count(DISTINCT product) AS product_count,
        (SELECT count(*) FROM ({PRODUCT_SUMMARY}) WHERE is_frequent) AS frequent_products,
        min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS sale_days
    FROM (SELECT product, if(product IS NULL, NULL, sale_date) AS day FROM sales_history))"""

DAILY_TOTALS = _aggregate_daily_totals("sales_history")

DAILY_SALES = f"SELECT *, {log1p_or_default('quantity', 'NULL')} AS log_quantity FROM ({DAILY_TOTALS})"

DEMAND_PANEL = build_panel("sales_history")

EXPORT_PANEL = build_panel(
    f"(FROM ({CLEAN_SALES}) WHERE product NOT IN {NULL_MARKERS})"
)

WEEKDAY_SEASON_DEMAND = f"""
SELECT product, season, weekday, count(*) AS day_count,
    count(*) FILTER (quantity > 0) AS demand_days, sum(quantity) AS total_quantity,
    avg(quantity) AS mean_quantity, mean_quantity / nullif(any_value(overall), 0) AS demand_index
FROM (SELECT *, avg(quantity) OVER (PARTITION BY product) AS overall FROM ({DEMAND_PANEL}))
GROUP BY product, season, weekday"""

_SPLIT_PANEL = f"""(
SELECT *, if(sale_date > max(sale_date) OVER () - 30, 'holdout', 'train') AS split
FROM ({DEMAND_PANEL}))"""

_FEATURE_COLUMNS = f"""
product, sale_date, split, quantity, unit_price, weekday, season, {HISTORY_FEATURES}"""

TRAINING_FEATURES = f"""
SELECT {_FEATURE_COLUMNS}
FROM ({add_rolling_features(_SPLIT_PANEL, "product, split", "2 PRECEDING AND CURRENT ROW")})
WHERE unit_price IS NOT NULL"""

LEAK_FREE_FEATURES = f"""
SELECT {_FEATURE_COLUMNS}
FROM ({add_rolling_features(_SPLIT_PANEL, "product", "3 PRECEDING AND 1 PRECEDING")})
WHERE unit_price IS NOT NULL"""

FEATURE_MANIFEST = f"""
WITH levels AS (
    SELECT DISTINCT unnest([1, 2, 3]) AS kind_no, unnest(['product', 'weekday', 'season']) AS kind,
        unnest([product, weekday, season]) AS level
    FROM ({TRAINING_FEATURES}) WHERE split = 'train')
SELECT unnest(range(7))::INT AS feature_no, unnest({NUMERIC_FEATURE_NAMES}) AS feature,
    'numeric' AS kind
UNION ALL
SELECT (6 + row_number() OVER (ORDER BY kind_no, level))::INT, kind || '_' || level, kind
FROM (FROM levels QUALIFY level > min(level) OVER (PARTITION BY kind))"""

DESIGN_MATRIX = f"""
WITH manifest AS ({FEATURE_MANIFEST})
SELECT product, sale_date, split, quantity AS label,
    [unit_price, {HISTORY_FEATURES}] AS numeric_values,
    [n FOR n IN [p.feature_no, w.feature_no, s.feature_no] IF n IS NOT NULL] AS active_indicators,
    (SELECT count(*) FROM manifest)::INT AS feature_count
FROM ({TRAINING_FEATURES})
LEFT JOIN manifest p ON p.feature = 'product_' || product
LEFT JOIN manifest w ON w.feature = 'weekday_' || weekday
LEFT JOIN manifest s ON s.feature = 'season_' || season"""

_SALES_WITH_RECENT_FLAG = """
SELECT *, loaded_on > (SELECT max(loaded_on) - 7 FROM sales_history) AS is_recent
FROM sales_history"""

MERGED_DAILY_SALES = f"""
SELECT product, sale_date, count(*) AS line_count, sum(quantity) AS quantity,
    avg(unit_price) AS unit_price,
    CASE WHEN bool_and(is_recent) THEN 'inserted' WHEN bool_or(is_recent) THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM ({_SALES_WITH_RECENT_FLAG}) WHERE product IS NOT NULL GROUP BY product, sale_date"""

REFRESHED_PANEL = f"""
WITH base AS (FROM ({_SALES_WITH_RECENT_FLAG}) WHERE NOT is_recent),
days AS (
    SELECT product, sale_date, bool_or(is_recent) AS is_loaded, count(unit_price) AS prices
    FROM ({_SALES_WITH_RECENT_FLAG}) GROUP BY ALL)
SELECT fresh.*, CASE
    WHEN stale.product IS NULL THEN 'inserted'
    WHEN is_loaded THEN 'updated'
    WHEN coalesce(prices, 0) = 0 AND earlier.modal_price IS DISTINCT FROM later.modal_price
        THEN 'updated'
    ELSE 'unchanged' END AS change_kind
FROM ({DEMAND_PANEL}) fresh
LEFT JOIN ({build_panel("base")}) stale USING (product, sale_date)
LEFT JOIN days USING (product, sale_date)
LEFT JOIN ({_summarize_products("base")}) earlier USING (product)
LEFT JOIN ({PRODUCT_SUMMARY}) later USING (product)"""
