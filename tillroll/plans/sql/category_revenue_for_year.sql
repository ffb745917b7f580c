-- Revenue per product category in calendar year 2024; every listing of a product counts.
SELECT p.category, SUM(t.quantity * t.price) AS total_revenue
FROM txn_history t
JOIN product_dim p ON t.product_id = p.product_id
WHERE t.transaction_date >= TIMESTAMP '2024-01-01' AND t.transaction_date < TIMESTAMP '2025-01-01'
GROUP BY p.category
