-- Share of each month's buying customers who bought in an earlier month.
WITH months AS (
    SELECT DISTINCT customer_id, CAST(DATE_TRUNC('month', transaction_date) AS DATE) AS month
    FROM txn_history
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), firsts AS (
    SELECT customer_id, MIN(month) AS first_month FROM months GROUP BY customer_id
)
SELECT m.month, COUNT(*) AS customers, COUNT(*) FILTER (WHERE m.month > f.first_month) AS returning,
       CAST(COUNT(*) FILTER (WHERE m.month > f.first_month) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM months m JOIN firsts f USING (customer_id)
GROUP BY m.month
