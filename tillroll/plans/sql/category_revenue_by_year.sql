-- Revenue per category and year with the category's rank within its year.
WITH per_year AS (
    SELECT CAST(YEAR(t.transaction_date) AS INTEGER) AS year, p.category,
           SUM(t.quantity * t.price) AS total_revenue
    FROM txn_history t
    JOIN product_dim p ON t.product_id = p.product_id
    WHERE t.transaction_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT year, category, total_revenue,
       CAST(RANK() OVER (PARTITION BY year ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS year_rank
FROM per_year
