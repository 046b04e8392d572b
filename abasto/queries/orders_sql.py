"""DuckDB SQL equivalents of the order queries."""

from abasto.queries.cleaning_sql import extract_base_name
from abasto.queries.demand_sql import (
    HISTORY_FEATURES,
    TRAINING_FEATURES,
    log1p_or_default,
    build_panel,
    add_rolling_features,
    sample_stddev,
)

OLDEST_FIRST = "ORDER BY order_date NULLS LAST, order_detail_id"
NEWEST_FIRST = "ORDER BY order_date DESC NULLS FIRST, order_detail_id DESC"

ORDER_HISTORY = """
SELECT d.id AS order_detail_id, order_date, product_name, quantity
FROM order_details d
JOIN order_headers h ON h.id = d.order_id
JOIN products p ON p.id = d.product_id"""

NAMED_LINES = f"""
SELECT *, row_number() OVER (PARTITION BY product_name {NEWEST_FIRST}) AS recency
FROM ({ORDER_HISTORY}) WHERE product_name IS NOT NULL"""

INVALID_ORDER_LINES = """
FROM (
    SELECT d.id AS order_detail_id, order_id, product_id, quantity, [problem FOR problem IN [
        CASE WHEN h.id IS NULL THEN 'no_order' END,
        CASE WHEN p.id IS NULL THEN 'no_product' END,
        CASE WHEN h.id IS NOT NULL AND order_date IS NULL THEN 'no_date' END,
        CASE WHEN p.id IS NOT NULL AND product_name IS NULL THEN 'no_name' END,
        CASE WHEN quantity IS NULL THEN 'no_quantity' END] IF problem IS NOT NULL] AS problems
    FROM order_details d
    LEFT JOIN order_headers h ON h.id = d.order_id
    LEFT JOIN products p ON p.id = d.product_id)
WHERE len(problems) > 0"""

EARLIEST_LINES = f"""
SELECT (row_number() OVER ({OLDEST_FIRST}))::INT AS line_no, *
FROM ({ORDER_HISTORY}) QUALIFY line_no <= 20"""

_LINE_FEATURES = f"""
SELECT * EXCLUDE (frame), list_avg(frame) AS mean_3, {sample_stddev("frame")} AS std_3,
    {log1p_or_default("coalesce(lag_1, 0)", "NULL")} AS log_lag_1, {log1p_or_default("mean_3", "NULL")} AS log_mean_3,
    ln(1 + std_3) AS log_std_3
FROM (
    SELECT *, lag(quantity) OVER series AS lag_1,
        list(quantity) OVER (series ROWS 2 PRECEDING) AS frame
    FROM ({NAMED_LINES}) WINDOW series AS (PARTITION BY product_name {OLDEST_FIRST}))"""

LINE_FEATURES = f"SELECT * EXCLUDE (recency) FROM ({_LINE_FEATURES})"

LAST_LINE_FEATURES = f"FROM ({_LINE_FEATURES}) WHERE recency = 1"

RECENT_QUANTITIES = f"""
SELECT product_name, list(quantity ORDER BY recency DESC) AS quantities
FROM ({NAMED_LINES}) WHERE recency <= 3 GROUP BY product_name"""

TAIL_MEAN = (
    "list_reduce(quantities, lambda total, value: total + value) / len(quantities)"
)

TAIL_FEATURES = f"""quantities[-1] AS lag_1, {TAIL_MEAN} AS mean_3,
    CASE WHEN mean_3 IS NULL THEN NULL WHEN list_min(quantities) = list_max(quantities) THEN 0
        ELSE list_stddev_pop(quantities) END AS std_3,
    {log1p_or_default("lag_1", "NULL")} AS log_lag_1, {log1p_or_default("mean_3", "NULL")} AS log_mean_3,
    {log1p_or_default("std_3", "0")} AS log_std_3"""

RECENT_ORDER_STATE = f"SELECT *, {TAIL_FEATURES} FROM ({RECENT_QUANTITIES})"

_ORDER_PANEL = build_panel(f"""(
SELECT product_name AS product, order_date::DATE AS sale_date, quantity, 0 AS unit_price
FROM ({ORDER_HISTORY}) WHERE order_date IS NOT NULL AND quantity IS NOT NULL)""")

ORDER_PANEL_FEATURES = f"""
SELECT product AS product_name, sale_date AS order_day, quantity, {HISTORY_FEATURES}
FROM ({add_rolling_features(f"({_ORDER_PANEL})", "product", "2 PRECEDING AND CURRENT ROW")})"""

TRAINING_SERVING_SKEW = f"""
WITH sources AS (
    SELECT 'training' AS source, {HISTORY_FEATURES} FROM ({TRAINING_FEATURES}) WHERE split = 'train'
    UNION ALL SELECT 'one_step', {HISTORY_FEATURES} FROM ({LAST_LINE_FEATURES})
    UNION ALL SELECT 'recursive', {HISTORY_FEATURES} FROM ({RECENT_ORDER_STATE}))
SELECT source, feature, count(*) AS row_count, count(*) - count(value) AS null_count,
    avg(value) AS mean_value, stddev_pop(value) AS std_value, min(value) AS min_value,
    max(value) AS max_value
FROM sources UNPIVOT INCLUDE NULLS (value FOR feature IN ({HISTORY_FEATURES}))
GROUP BY source, feature"""

CATALOG_NAME_COVERAGE = f"""
SELECT *, CASE WHEN own_lines > 275 THEN 'modelled' WHEN base_lines > 275 THEN 'modelled_as_base'
    WHEN own_lines + base_lines > 0 THEN 'too_few_lines' ELSE 'unknown' END AS status
FROM (
    SELECT *, (SELECT count(*) FROM sales_history WHERE product = product_name) AS own_lines,
        (SELECT count(*) FROM sales_history WHERE product = base_name) AS base_lines
    FROM (
        SELECT product_name, count(*) AS listings, {extract_base_name("product_name")} AS base_name
        FROM products WHERE product_name IS NOT NULL GROUP BY product_name))"""
