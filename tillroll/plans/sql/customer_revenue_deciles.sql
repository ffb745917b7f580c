-- Ten revenue deciles of named customers with non-null revenue, highest revenue in decile 1.
WITH revenue AS (
    SELECT customer_id, SUM(quantity * price) AS total_revenue
    FROM txn_history
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING SUM(quantity * price) IS NOT NULL
), split AS (
    SELECT *, NTILE(10) OVER (ORDER BY total_revenue DESC, customer_id) AS decile
    FROM revenue
)
SELECT CAST(decile AS INTEGER) AS decile, COUNT(*) AS customers, SUM(total_revenue) AS revenue,
       MIN(total_revenue) AS min_revenue, MAX(total_revenue) AS max_revenue
FROM split
GROUP BY decile
