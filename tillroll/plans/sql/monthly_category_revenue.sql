-- Units and revenue per calendar month and product category.
SELECT CAST(DATE_TRUNC('month', t.transaction_date) AS DATE) AS month, p.category,
       SUM(t.quantity) AS units, SUM(t.quantity * t.price) AS revenue
FROM txn_history t
JOIN product_dim p ON t.product_id = p.product_id
WHERE t.transaction_date IS NOT NULL
GROUP BY 1, 2
