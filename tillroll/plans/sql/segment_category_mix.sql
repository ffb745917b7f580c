-- Revenue per default customer segment and product category, with its share of the segment and the lift.
WITH joined AS (
    SELECT s.rfm_cluster, p.category, t.customer_id, t.quantity * t.price AS revenue
    FROM txn_history t
    JOIN {rfm_assign_given_centroids} s ON s.customer_id = t.customer_id
    JOIN product_dim p ON p.product_id = t.product_id
), mix AS (
    SELECT rfm_cluster, category, COUNT(DISTINCT customer_id) AS buyers,
           CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38, 2)) AS revenue
    FROM joined
    GROUP BY ALL
), totals AS (
    SELECT *, CAST(revenue AS DOUBLE) AS r,
           CAST(SUM(revenue) OVER (PARTITION BY rfm_cluster) AS DOUBLE) AS of_cluster,
           CAST(SUM(revenue) OVER (PARTITION BY category) AS DOUBLE) AS of_category,
           CAST(SUM(revenue) OVER () AS DOUBLE) AS of_all
    FROM mix
)
SELECT rfm_cluster, category, buyers, revenue, r / NULLIF(of_cluster, 0) AS share,
       r / NULLIF(of_cluster, 0) / NULLIF(of_category / NULLIF(of_all, 0), 0) AS lift
FROM totals
