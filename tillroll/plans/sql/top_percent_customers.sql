-- Customers whose revenue percent rank is at most 0.10, ties included.
WITH revenue AS (
    SELECT customer_id, SUM(quantity * price) AS total_revenue
    FROM txn_history
    GROUP BY customer_id
), ranked AS (
    SELECT customer_id, total_revenue,
           PERCENT_RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS rank_percentile
    FROM revenue
)
SELECT customer_id, total_revenue
FROM ranked
WHERE rank_percentile <= 0.10
ORDER BY total_revenue DESC NULLS LAST, customer_id
