-- Recency, frequency and monetary value per customer as of 2025-01-01.
SELECT customer_id,
       DATE_DIFF('day', MAX(CAST(transaction_date AS DATE)), DATE '2025-01-01') AS recency,
       COUNT(DISTINCT CAST(transaction_date AS DATE)) AS frequency,
       SUM(quantity * price) AS monetary
FROM txn_history
GROUP BY customer_id
