"""DuckDB SQL that computes exact reference values for the approximate queries."""

PRODUCTS_PER_PERIOD = """
SELECT coalesce(period, 'all') AS sale_period, count(*) AS line_count,
    count(DISTINCT product) AS product_count
FROM (SELECT product, strftime(sale_date, '%Y-%m') AS period FROM sales_history)
WHERE product IS NOT NULL GROUP BY ROLLUP (period) ORDER BY sale_period"""
