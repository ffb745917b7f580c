-- Every customer's revenue and its percent rank, highest revenue first, null revenue last.
WITH revenue AS (
    SELECT customer_id, SUM(quantity * price) AS total_revenue
    FROM txn_history
    GROUP BY customer_id
)
SELECT customer_id, total_revenue,
       PERCENT_RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS rank_percentile
FROM revenue
