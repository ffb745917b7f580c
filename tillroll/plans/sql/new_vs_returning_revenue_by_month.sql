-- Each month's revenue and customers split between first-month and returning customers.
WITH lines AS (
    SELECT customer_id, CAST(DATE_TRUNC('month', transaction_date) AS DATE) AS month, quantity * price AS value
    FROM txn_history
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), firsts AS (
    SELECT customer_id, MIN(month) AS first_month FROM lines GROUP BY customer_id
)
SELECT l.month,
       COUNT(DISTINCT l.customer_id) FILTER (WHERE l.month = f.first_month) AS new_customers,
       COUNT(DISTINCT l.customer_id) FILTER (WHERE l.month > f.first_month) AS returning_customers,
       COALESCE(SUM(l.value) FILTER (WHERE l.month = f.first_month), 0) AS new_revenue,
       COALESCE(SUM(l.value) FILTER (WHERE l.month > f.first_month), 0) AS returning_revenue
FROM lines l JOIN firsts f USING (customer_id)
GROUP BY l.month
