-- Revenue and sale lines per store and calendar day.
SELECT store_code, CAST(transaction_date AS DATE) AS day, COUNT(*) AS lines, SUM(quantity * price) AS revenue
FROM txn_history
WHERE transaction_date IS NOT NULL
GROUP BY 1, 2
