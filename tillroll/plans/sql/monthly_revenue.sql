-- Revenue, sale lines, units and distinct customers per calendar month.
SELECT CAST(DATE_TRUNC('month', transaction_date) AS DATE) AS month, COUNT(*) AS lines,
       SUM(quantity) AS units, SUM(quantity * price) AS revenue, COUNT(DISTINCT customer_id) AS customers
FROM txn_history
WHERE transaction_date IS NOT NULL
GROUP BY 1
