-- Sale lines whose product is null or unknown to the product dimension.
SELECT product_id, COUNT(*) AS line_count, SUM(quantity * price) AS total_revenue
FROM txn_history t
WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = t.product_id)
GROUP BY product_id
