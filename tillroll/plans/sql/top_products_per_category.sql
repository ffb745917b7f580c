-- The ten best-selling products by revenue within each category in 2024.
WITH per_pair AS (
    SELECT p.category, t.product_id, SUM(t.quantity * t.price) AS revenue
    FROM txn_history t
    JOIN product_dim p ON t.product_id = p.product_id
    WHERE t.transaction_date >= TIMESTAMP '2024-01-01' AND t.transaction_date < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2
), ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS product_rank
    FROM per_pair
)
SELECT category, product_id, revenue, CAST(product_rank AS INTEGER) AS product_rank
FROM ordered WHERE product_rank <= 10
