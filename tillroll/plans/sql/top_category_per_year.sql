-- The top revenue category of every year.
WITH per_year AS (
    SELECT CAST(YEAR(t.transaction_date) AS INTEGER) AS year, p.category,
           SUM(t.quantity * t.price) AS total_revenue
    FROM txn_history t
    JOIN product_dim p ON t.product_id = p.product_id
    WHERE t.transaction_date IS NOT NULL
    GROUP BY 1, 2
), ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY total_revenue DESC NULLS LAST, category) AS n
    FROM per_year
)
SELECT year, category, total_revenue FROM ordered WHERE n = 1
