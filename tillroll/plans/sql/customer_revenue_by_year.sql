-- Revenue per customer and year with the previous calendar year's revenue.
WITH per_year AS (
    SELECT customer_id, CAST(YEAR(transaction_date) AS INTEGER) AS year, SUM(quantity * price) AS revenue
    FROM txn_history
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT c.customer_id, c.year, c.revenue, p.revenue AS prev_revenue, c.revenue - p.revenue AS change
FROM per_year c
LEFT JOIN per_year p ON p.customer_id = c.customer_id AND p.year = c.year - 1
