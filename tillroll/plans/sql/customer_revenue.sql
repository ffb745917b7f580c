-- Revenue per customer over all time; null ids form one group.
SELECT customer_id, SUM(quantity * price) AS total_revenue
FROM txn_history
GROUP BY customer_id
