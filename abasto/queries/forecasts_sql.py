"""DuckDB SQL equivalents of the forecast queries.

Instead of traversing the trees, each leaf is converted to the feature bounds that lead to it. A
row's score is the sum of the values of the leaves whose bounds it satisfies.
"""

from abasto.queries.cleaning_sql import extract_base_name, season_label, weekday
from abasto.queries.demand_sql import (
    DEMAND_PANEL,
    HISTORY_FEATURES,
    NUMERIC_FEATURE_NAMES,
    PRODUCT_SUMMARY,
    TRAINING_FEATURES,
    log1p_or_default,
    sample_stddev,
)
from abasto.queries.orders_sql import (
    LAST_LINE_FEATURES,
    NAMED_LINES,
    ORDER_HISTORY,
    RECENT_QUANTITIES,
    TAIL_FEATURES,
    TAIL_MEAN,
)

_NUMERIC_FEATURES = ("unit_price", *HISTORY_FEATURES.split(", "))

_LEAF_BOUNDS = ", ".join(
    f"""
    coalesce(max(threshold) FILTER (feature = '{name}' AND NOT if_below), '-inf') AS {name}_from,
    coalesce(min(threshold) FILTER (feature = '{name}' AND NOT if_above), 'inf') AS {name}_until,
    count(*) FILTER (feature = '{name}' AND NOT if_missing) = 0 AS {name}_optional"""
    for name in _NUMERIC_FEATURES
)

_TREE_LEAVES = f"""
WITH RECURSIVE nodes AS (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees),
turns AS (
    SELECT tree_id, node_id AS leaf_id, leaf_value, node_id, feature, threshold,
        true AS if_below, true AS if_above, true AS if_missing
    FROM nodes WHERE feature IS NULL
    UNION ALL
    SELECT t.tree_id, leaf_id, t.leaf_value, n.node_id, n.feature, n.threshold,
        t.node_id = yes_node, t.node_id = no_node, t.node_id = missing_node
    FROM turns t JOIN nodes n
        ON n.tree_id = t.tree_id AND t.node_id IN (yes_node, no_node, missing_node))
SELECT tree_id, leaf_value, {_LEAF_BOUNDS},
    coalesce(list(feature) FILTER (is_indicator AND NOT if(0 < threshold, if_below, if_above)), [])
        AS needed,
    coalesce(list(feature) FILTER (is_indicator AND NOT if(1 < threshold, if_below, if_above)), [])
        AS barred
FROM (SELECT *, NOT list_contains({NUMERIC_FEATURE_NAMES}, feature) AS is_indicator FROM turns)
GROUP BY tree_id, leaf_id, leaf_value"""

_WITHIN_LEAF_BOUNDS = " AND ".join(
    f"coalesce({name} >= {name}_from AND {name} < {name}_until, {name}_optional)"
    for name in _NUMERIC_FEATURES
)

_NO_INDICATORS = "[]::VARCHAR[] AS active"


def round_two_decimals(expr: str) -> str:
    """Return SQL that rounds ``expr`` to two decimals using half-even rounding."""
    return f"round_even(({expr}) * 100, 0) / 100"


def _score_rows(features_sql: str) -> str:
    return f"""
SELECT inputs.*, sum(leaf_value ORDER BY tree_id)
    FILTER (list_has_all(active, needed) AND NOT list_has_any(active, barred)) AS score
FROM ({features_sql}) inputs JOIN leaves ON {_WITHIN_LEAF_BOUNDS} GROUP BY ALL"""


def _build_recursive_forecast(
    series_sql: str, passthrough_cols: str, scoring_sql: str
) -> str:
    """Build SQL that forecasts each series in ``series_sql`` one step at a time.

    ``scoring_sql`` must add a ``score`` column to the rows of the recursive ``walk`` CTE.
    """
    return f"""
WITH RECURSIVE leaves AS MATERIALIZED ({_TREE_LEAVES}),
walk AS (
    SELECT {passthrough_cols}, days, 0 AS step, NULL::DOUBLE AS predicted_quantity, quantities
    FROM ({series_sql})
    UNION ALL
    SELECT {passthrough_cols}, days, step + 1, next, list_append(quantities, next)[-3:]
    FROM (SELECT *, greatest({round_two_decimals("score")}, 0) AS next FROM ({scoring_sql})))
FROM walk WHERE step > 0"""


_MODEL_STEP = _score_rows(
    f"SELECT *, price AS unit_price, {TAIL_FEATURES}, {_NO_INDICATORS} FROM walk WHERE step < days"
)


def _build_daily_forecasts(series_sql: str, scoring_sql: str = _MODEL_STEP) -> str:
    passthrough_cols = "request_id, entry_no, product_name, request_date, price"
    return f"""
SELECT request_id, entry_no, step, product_name, request_date + step AS forecast_date,
    predicted_quantity
FROM ({_build_recursive_forecast(series_sql, passthrough_cols, scoring_sql)})"""


DECODED_REQUESTS = r"""
WITH documents AS (
    SELECT request_id, received_at, count(*) AS deliveries,
        CASE WHEN json_valid(body) THEN body END AS doc
    FROM forecast_requests GROUP BY request_id, received_at, body),
members AS (
    SELECT *,
        CASE WHEN regexp_full_match(doc ->> '$.date', '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(doc ->> '$.date' AS DATE) END AS request_date,
        CASE WHEN coalesce(json_type(doc, '$.days'), 'NULL') = 'NULL' THEN 1
            WHEN json_type(doc, '$.days') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.days' AS INT) END AS days,
        CASE WHEN json_type(doc, '$.season') = 'VARCHAR' THEN doc ->> '$.season' END AS season,
        json_extract(doc, '$.products[*]') AS entries
    FROM documents)
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
    WHEN request_date IS NULL THEN 'bad_date'
    WHEN days IS NULL THEN 'bad_days'
    WHEN json_type(doc, '$.products') NOT IN ('NULL', 'ARRAY') THEN 'bad_products'
    WHEN len([1 FOR entry IN entries IF json_type(entry) <> 'OBJECT'
        OR json_type(entry, '$.price') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) > 0
        THEN 'bad_products'
    ELSE 'accepted' END AS status
FROM members"""

REQUEST_AUDIT = f"""
SELECT request_id, received_at, deliveries, status,
    CASE WHEN status = 'accepted' THEN len(entries)::INT END AS entry_count
FROM ({DECODED_REQUESTS})"""

REQUEST_ENTRIES = f"""
SELECT request_id, (place - 1)::INT AS entry_no, request_date, days, season,
    CASE WHEN json_type(entry, '$.productName') = 'VARCHAR' THEN entry ->> '$.productName' END
        AS product_name,
    coalesce((entry ->> '$.price')::DOUBLE, 0) AS price
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM ({DECODED_REQUESTS}) WHERE status = 'accepted')"""

MATCHED_REQUESTS = f"""
SELECT request_id, entry_no, product_name, coalesce(lines, 0) AS history_lines,
    lines IS NOT NULL AS is_matched, last_order_date,
    CASE WHEN is_matched
        THEN count(lines) OVER (PARTITION BY request_id ORDER BY entry_no) - 1 END::INT AS answer_no
FROM ({REQUEST_ENTRIES}) LEFT JOIN (
    SELECT product_name, count(*) AS lines, max(order_date) AS last_order_date
    FROM ({ORDER_HISTORY}) GROUP BY product_name) USING (product_name)"""

MODEL_FEATURE_USAGE = f"""
SELECT feature, coalesce(kind, 'indicator') AS kind, count(tree_id) AS split_count,
    count(DISTINCT tree_id) AS tree_count, min(threshold) AS min_threshold,
    max(threshold) AS max_threshold
FROM (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees)
FULL JOIN (SELECT unnest({NUMERIC_FEATURE_NAMES}) AS feature, 'numeric' AS kind) USING (feature)
WHERE feature IS NOT NULL GROUP BY ALL"""

_HOLDOUT_INPUTS = f"""
SELECT *, ['product_' || product, 'weekday_' || weekday, 'season_' || season] AS active
FROM ({TRAINING_FEATURES}) WHERE split = 'holdout'"""

SCORED_HOLDOUT = f"""
WITH leaves AS ({_TREE_LEAVES})
SELECT product, sale_date, quantity, greatest(score, 0) AS prediction,
    round_even(prediction, 0) AS predicted_units, abs(quantity - predicted_units) AS abs_error
FROM ({_score_rows(_HOLDOUT_INPUTS)})"""

LATEST_FORECASTS = f"""
WITH leaves AS ({_TREE_LEAVES})
SELECT product_name, {round_two_decimals("score")} AS predicted_quantity
FROM ({_score_rows(f"SELECT *, 0 AS unit_price, {_NO_INDICATORS} FROM ({LAST_LINE_FEATURES})")})"""

_MATCHED_ENTRIES = (
    f"FROM ({REQUEST_ENTRIES}) JOIN ({RECENT_QUANTITIES}) USING (product_name)"
)

DAILY_FORECASTS = _build_daily_forecasts(_MATCHED_ENTRIES)

_TOTAL_AND_DAYS = f"""
    {round_two_decimals("coalesce(sum(predicted_quantity ORDER BY step), 0)")} AS predicted_total,
    coalesce(list(
        {{'date': forecast_date::VARCHAR, 'predicted_quantity': predicted_quantity}} ORDER BY step)
        FILTER (step > 0), []) AS daily_predictions"""

NESTED_FORECASTS = f"""
SELECT request_id, entry_no, product_name AS product_id, {_TOTAL_AND_DAYS}
FROM ({_MATCHED_ENTRIES}) LEFT JOIN ({DAILY_FORECASTS}) USING (request_id, entry_no, product_name)
GROUP BY request_id, entry_no, product_name"""

MOVING_AVERAGE_FORECASTS = _build_daily_forecasts(
    f"""
FROM ({REQUEST_ENTRIES}) JOIN (
    SELECT product_name, list(quantity ORDER BY recency DESC)[-3:] AS quantities
    FROM ({NAMED_LINES}) WHERE quantity IS NOT NULL GROUP BY product_name) USING (product_name)""",
    f"SELECT *, {TAIL_MEAN} AS score FROM walk WHERE step < days",
)

_PANEL_TAILS = f"""
SELECT product, modal_price AS unit_price, max(sale_date) AS origin, 30 AS days,
    NULL AS asked_season, list(quantity ORDER BY sale_date)[-3:] AS quantities
FROM ({DEMAND_PANEL}) JOIN ({PRODUCT_SUMMARY}) USING (product)
GROUP BY product, modal_price HAVING count(*) >= 3"""

_PANEL_STEP = _score_rows(f"""
SELECT *, [{log1p_or_default("value", "0")} FOR value IN quantities] AS logs,
    quantities[-1] AS lag_1, list_avg(quantities) AS mean_3,
    {sample_stddev("quantities")} AS std_3,
    logs[-1] AS log_lag_1, list_avg(logs) AS log_mean_3, {sample_stddev("logs")} AS log_std_3,
    ['product_' || product, 'weekday_' || {weekday("origin + step + 1")},
        'season_' || coalesce(asked_season, {season_label("origin + step + 1")})] AS active
FROM walk WHERE step < days""")

_PANEL_SERIES = "product, unit_price, origin, asked_season::VARCHAR AS asked_season"

CATALOG_FORECAST = f"""
SELECT product, step, origin + step AS forecast_date, predicted_quantity
FROM ({_build_recursive_forecast(_PANEL_TAILS, _PANEL_SERIES, _PANEL_STEP)})"""

_ENTRIES_ON_PANEL = f"""
SELECT request_id, entry_no, product_name, product, days, request_date AS origin,
    entry.season AS asked_season, list(quantity ORDER BY sale_date)[-3:] AS quantities,
    last(if(price > 0, price, unit_price) ORDER BY sale_date) AS unit_price
FROM (SELECT *, {extract_base_name("product_name")} AS product FROM ({REQUEST_ENTRIES})) entry
JOIN ({DEMAND_PANEL}) USING (product)
WHERE sale_date <= request_date GROUP BY ALL HAVING count(*) >= 3"""

_ENTRY_SERIES = f"request_id, entry_no, product_name, {_PANEL_SERIES}"

FORECASTS_AS_TRAINED = f"""
SELECT request_id, entry_no, step, product_name, origin + step AS forecast_date, predicted_quantity
FROM ({_build_recursive_forecast(_ENTRIES_ON_PANEL, _ENTRY_SERIES, _PANEL_STEP)})"""

HISTORY_WITH_FORECAST = f"""
SELECT request_id, entry_no, (1 - recency)::INT AS step, product_name, 'actual' AS kind,
    order_detail_id, order_date::DATE AS series_date, quantity
FROM ({REQUEST_ENTRIES}) JOIN ({NAMED_LINES}) USING (product_name) WHERE recency <= 3
UNION ALL
SELECT request_id, entry_no, step, product_name, 'forecast', NULL, forecast_date, predicted_quantity
FROM ({DAILY_FORECASTS})"""

_ENTRIES_AS_OF = f"""
SELECT request_id, entry_no, product_name, request_date, price, days,
    list(quantity ORDER BY recency DESC)[-3:] AS quantities
FROM ({REQUEST_ENTRIES}) JOIN ({NAMED_LINES}) USING (product_name)
WHERE order_date::DATE <= request_date GROUP BY ALL"""

REPLAYED_REQUESTS = f"""
WITH ordered AS (
    SELECT product_name, order_date::DATE AS forecast_date, sum(quantity) AS quantity
    FROM ({ORDER_HISTORY}) GROUP BY ALL)
SELECT replayed.*, CASE WHEN forecast_date <= (SELECT max(forecast_date) FROM ordered)
    THEN coalesce(quantity, 0) END AS actual_quantity
FROM ({_build_daily_forecasts(_ENTRIES_AS_OF)}) replayed LEFT JOIN ordered USING (product_name, forecast_date)"""

ACCURACY_BY_HORIZON = f"""
SELECT step, count(*) AS forecast_count, avg(p) AS mean_predicted, avg(y) AS mean_actual,
    avg(abs(p - y)) AS mae, avg(200 * abs(p - y) / (abs(y) + abs(p) + 1e-8)) AS smape
FROM (SELECT step, predicted_quantity AS p, actual_quantity AS y FROM ({REPLAYED_REQUESTS}))
WHERE y IS NOT NULL GROUP BY step"""

_SCENARIOS = f"""
SELECT *, modal_price * price_percent / 100 AS price, 7 AS days
FROM (
    SELECT *, unnest([80, 90, 100, 110, 120]) AS price_percent
    FROM ({RECENT_QUANTITIES}) JOIN ({PRODUCT_SUMMARY}) ON product = product_name
    WHERE modal_price IS NOT NULL)"""

PRICE_SCENARIOS = f"""
SELECT product_name, price_percent, price,
    {round_two_decimals("sum(predicted_quantity ORDER BY step)")} AS predicted_total,
    price * predicted_total AS predicted_revenue
FROM ({_build_recursive_forecast(_SCENARIOS, "product_name, price_percent, price", _MODEL_STEP)})
GROUP BY product_name, price_percent, price"""

CURRENT_FORECASTS = f"""
SELECT product_name, forecast_date, predicted_quantity, step, request_id, entry_no, received_at
FROM ({DAILY_FORECASTS}) JOIN ({REQUEST_AUDIT}) USING (request_id)
QUALIFY row_number() OVER (PARTITION BY product_name, forecast_date
    ORDER BY received_at DESC, request_id DESC, entry_no DESC) = 1"""

_BACKTEST_ORIGINS = f"""
SELECT product, modal_price AS unit_price, sale_date AS origin, 7 AS days, NULL AS asked_season,
    list(quantity) OVER (series ROWS 2 PRECEDING) AS quantities,
    list(quantity) OVER (series ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS week
FROM ({DEMAND_PANEL}) JOIN ({PRODUCT_SUMMARY}) USING (product)
WINDOW series AS (PARTITION BY product ORDER BY sale_date) QUALIFY len(quantities) = 3"""

WEEKLY_DEMAND_INTERVALS = f"""
WITH totals AS (
    SELECT product, origin, {round_two_decimals("sum(predicted_quantity ORDER BY step)")} AS total
    FROM ({_build_recursive_forecast(_BACKTEST_ORIGINS, _PANEL_SERIES, _PANEL_STEP)}) GROUP BY product, origin),
errors AS (
    SELECT product, max_by(total, origin) AS predicted_total,
        count(*) FILTER (len(week) = 7) AS n,
        list_sort(list(list_sum(week) - total) FILTER (len(week) = 7)) AS sorted
    FROM totals JOIN ({_BACKTEST_ORIGINS}) USING (product, origin) GROUP BY product)
SELECT product, predicted_total, n AS error_count,
    CASE WHEN n > 0 THEN greatest(predicted_total + sorted[ceil(n / 20)::INT], 0) END AS low_total,
    CASE WHEN n > 0 THEN greatest(predicted_total + sorted[ceil(19 * n / 20)::INT], 0) END
        AS high_total
FROM errors"""

_ENTRIES_AS_OF_RECEIPT = f"""
SELECT request_id, entry_no, product_name, request_date, days, price,
    list(quantity ORDER BY order_date, order_detail_id)[-3:] AS quantities,
    last(order_detail_id ORDER BY order_date, order_detail_id) AS last_detail_id
FROM ({REQUEST_ENTRIES}) JOIN ({REQUEST_AUDIT}) USING (request_id)
JOIN ({ORDER_HISTORY}) USING (product_name) WHERE order_date <= received_at GROUP BY ALL"""

FORECASTS_ON_RECEIPT = f"""
SELECT request_id, entry_no, product_name, last_detail_id, {_TOTAL_AND_DAYS}
FROM ({_ENTRIES_AS_OF_RECEIPT})
LEFT JOIN ({_build_daily_forecasts(_ENTRIES_AS_OF_RECEIPT)}) USING (request_id, entry_no, product_name)
GROUP BY request_id, entry_no, product_name, last_detail_id"""
