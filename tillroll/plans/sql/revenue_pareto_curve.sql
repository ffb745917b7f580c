-- Cumulative share of revenue against cumulative share of customers, richest first.
WITH revenue AS (
    SELECT customer_id, SUM(quantity * price) AS total_revenue
    FROM txn_history
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING SUM(quantity * price) IS NOT NULL
), ordered AS (
    SELECT customer_id, total_revenue,
           ROW_NUMBER() OVER (ORDER BY total_revenue DESC, customer_id) AS position,
           SUM(total_revenue) OVER (ORDER BY total_revenue DESC, customer_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
           COUNT(*) OVER () AS n,
           SUM(total_revenue) OVER () AS total
    FROM revenue
)
SELECT customer_id, total_revenue, position,
       position / n AS customer_share,
       cumulative_revenue,
       CASE WHEN total = 0 THEN NULL ELSE CAST(cumulative_revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS revenue_share
FROM ordered
