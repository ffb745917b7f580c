-- Latest sale per customer, its date and calendar days to 2025-01-01, newest first.
SELECT customer_id,
       MAX(transaction_date) AS latest_transaction_date,
       CAST(MAX(transaction_date) AS DATE) AS latest_transaction_date_only,
       DATE_DIFF('day', CAST(MAX(transaction_date) AS DATE), DATE '2025-01-01') AS days_ago
FROM txn_history
GROUP BY customer_id
ORDER BY latest_transaction_date DESC NULLS LAST, customer_id
