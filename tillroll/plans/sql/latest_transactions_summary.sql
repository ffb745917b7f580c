-- Latest sale time per named customer and whole elapsed days to 2025-01-01 12:00:00.
SELECT customer_id, MAX(transaction_date) AS transaction_date,
       CAST(FLOOR(DATE_DIFF('microsecond', MAX(transaction_date), TIMESTAMP '2025-01-01 12:00:00') / 86400000000.0) AS BIGINT)
           AS days_ago
FROM txn_history
WHERE customer_id IS NOT NULL
GROUP BY customer_id
