"""DuckDB SQL equivalents of the streaming jobs' final output tables.

Streams not listed here produce the same final result as a batch query and reuse its SQL.
"""

from abasto.queries.cleaning_sql import (
    DELIVERED_RECORDS,
    UNIT_NORMALIZED_COLUMNS,
    DERIVED_COLUMNS,
    validate_lines,
    parse_lines,
)
from abasto.queries.evaluation_sql import LOGGED_ERRORS, MEAN_ERROR_METRICS
from abasto.queries.forecasts_sql import (
    DECODED_REQUESTS,
    LATEST_FORECASTS,
    NESTED_FORECASTS,
    round_two_decimals,
)
from abasto.queries.orders_sql import NAMED_LINES

INGESTED_LINES = f"""
SELECT file_id, record_no, arrived_at, product, quantity, unit, unit_price, sale_date
FROM ({parse_lines(f"({DELIVERED_RECORDS})")})"""

OUTLIER_FILTERED_SALES = f"""
SELECT *, {DERIVED_COLUMNS}
FROM (SELECT line_id, {UNIT_NORMALIZED_COLUMNS} FROM ({validate_lines("raw_sales")}) WHERE own_reason IS NULL)"""

LATEST_FORECASTS_WITH_COUNTS = f"""
SELECT product_name, count(*) AS line_count, min_by(order_detail_id, recency) AS last_detail_id,
    predicted_quantity
FROM ({NAMED_LINES}) JOIN ({LATEST_FORECASTS}) USING (product_name)
GROUP BY product_name, predicted_quantity"""

# The response is a struct here because its exact JSON serialization is unspecified.
RESPONSES = f"""
SELECT request_id, count(entry_no)::INT AS products_answered,
    coalesce(sum(len(daily_predictions)), 0)::BIGINT AS forecast_days,
    {round_two_decimals("coalesce(sum(predicted_total ORDER BY entry_no), 0)")} AS total_quantity,
    {{'predictions': coalesce(
        list(struct_pack(product_id, predicted_total, daily_predictions) ORDER BY entry_no)
        FILTER (entry_no IS NOT NULL), [])}} AS response
FROM ({DECODED_REQUESTS}) LEFT JOIN ({NESTED_FORECASTS}) USING (request_id)
WHERE status = 'accepted' GROUP BY request_id"""

DAILY_ACCURACY = f"""
SELECT run_id, sale_date, count(*) AS row_count, {MEAN_ERROR_METRICS},
    count(*) FILTER (abs_error <= 1) AS within_one
FROM ({LOGGED_ERRORS}) GROUP BY run_id, sale_date"""
