-- Customers whose last purchase date lies more than 365 days before 2025-01-01.
WITH per_customer AS (
    SELECT customer_id, MAX(CAST(transaction_date AS DATE)) AS last_purchase_date,
           SUM(quantity * price) AS revenue
    FROM txn_history
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, last_purchase_date, DATE_DIFF('day', last_purchase_date, DATE '2025-01-01') AS days_since, revenue
FROM per_customer
WHERE last_purchase_date IS NOT NULL AND DATE_DIFF('day', last_purchase_date, DATE '2025-01-01') > 365
