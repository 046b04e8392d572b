"""DuckDB SQL reference implementations of the evaluation queries."""

LOGGED_ERRORS = """
SELECT DISTINCT run_id, product, sale_date, quantity,
    round_even(greatest(prediction, 0), 0) AS predicted_units,
    abs(quantity - predicted_units) AS abs_error,
    abs_error / nullif(quantity + 1e-5, 0) AS rel_error
FROM past_predictions WHERE quantity IS NOT NULL AND prediction IS NOT NULL"""

MEAN_ERROR_METRICS = """avg(abs_error) AS mae,
    avg(200 * abs_error / (abs(quantity) + predicted_units + 1e-8)) AS smape"""

_ACCURACY_METRICS = f"""count(*) AS row_count,
    CASE WHEN min(quantity) = max(quantity) THEN (max(abs_error) = 0)::DOUBLE
        ELSE 1 - avg(abs_error * abs_error) / var_pop(quantity) END AS r2,
    {MEAN_ERROR_METRICS}"""

_CLASSIFIED_WITH_THRESHOLD = f"""
SELECT *, quantile_cont(abs_error, 0.95) OVER (PARTITION BY run_id) AS error_threshold,
    CASE WHEN abs_error <= 1 THEN 'Dentro del margen de ±1 unidad'
        WHEN abs_error > error_threshold THEN 'Outlier por cantidad extrema'
        WHEN rel_error > 0.5 THEN 'Mala predicción (Error Relativo Alto)'
        ELSE 'Predicción aceptable' END AS error_class
FROM ({LOGGED_ERRORS})"""

CLASSIFIED_ERRORS = (
    f"SELECT * EXCLUDE (error_threshold) FROM ({_CLASSIFIED_WITH_THRESHOLD})"
)

ERROR_CLASS_SUMMARY = f"""
SELECT run_id, error_class, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS row_share,
    sum(abs_error) AS total_abs_error, error_threshold
FROM ({_CLASSIFIED_WITH_THRESHOLD}) GROUP BY run_id, error_class, error_threshold"""

RUN_ACCURACY = (
    f"SELECT run_id, {_ACCURACY_METRICS} FROM ({LOGGED_ERRORS}) GROUP BY run_id"
)

PRODUCT_ACCURACY = f"""
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mae DESC, product) AS worst_rank
FROM (SELECT run_id, product, {_ACCURACY_METRICS} FROM ({LOGGED_ERRORS}) GROUP BY run_id, product)"""

ACTUAL_VS_PREDICTED = f"""
SELECT run_id, product, min(sale_date) AS first_date, max(sale_date) AS last_date,
    list(struct_pack(sale_date, quantity, predicted_units) ORDER BY sale_date) AS points
FROM ({LOGGED_ERRORS}) GROUP BY run_id, product"""

NAIVE_BASELINE_SKILL = f"""
WITH errors AS ({LOGGED_ERRORS}),
products AS (
    SELECT run_id, product, count(*) AS days, sum(today.abs_error) AS model,
        sum(abs(today.quantity - yesterday.quantity)) AS naive
    FROM errors today JOIN errors yesterday USING (run_id, product)
    WHERE yesterday.sale_date = today.sale_date - 1 GROUP BY ALL)
SELECT run_id, sum(days)::BIGINT AS row_count, sum(model) / row_count AS model_mae,
    sum(naive) / row_count AS naive_mae, model_mae / nullif(naive_mae, 0) AS mae_ratio,
    count(*) AS product_count, count(*) FILTER (model < naive) AS products_better
FROM products GROUP BY run_id"""
