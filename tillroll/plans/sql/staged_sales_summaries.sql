-- The first five products and customers of the summaries over the cleaned sale lines (as of noon, 2025-02-01).
WITH lines AS (
    SELECT * FROM {transactions_etl}
), products AS (
    SELECT product_id AS id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity_sold,
           CAST(SUM(price) AS DECIMAL(28, 2)) AS total_revenue
    FROM lines WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY id LIMIT 5
), customers AS (
    SELECT customer_id AS id, MAX(transaction_date) AS transaction_date
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY id LIMIT 5
)
SELECT 'product_sales' AS summary, ROW_NUMBER() OVER (ORDER BY id) AS position, id, total_quantity_sold, total_revenue,
       CAST(NULL AS TIMESTAMP) AS transaction_date, CAST(NULL AS BIGINT) AS days_ago
FROM products
UNION ALL
SELECT 'latest_transactions', ROW_NUMBER() OVER (ORDER BY id), id, NULL, NULL, transaction_date,
       CAST(FLOOR(DATE_DIFF('second', transaction_date, TIMESTAMP '2025-02-01 12:00:00') / 86400.0) AS BIGINT)
FROM customers
