-- The category with the most revenue in 2024; ties to the first category in binary order.
SELECT p.category, SUM(t.quantity * t.price) AS total_revenue
FROM txn_history t
JOIN product_dim p ON t.product_id = p.product_id
WHERE t.transaction_date >= TIMESTAMP '2024-01-01' AND t.transaction_date < TIMESTAMP '2025-01-01'
GROUP BY p.category
ORDER BY total_revenue DESC NULLS LAST, p.category
LIMIT 1
