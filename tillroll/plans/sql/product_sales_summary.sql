-- Units sold and summed unit price (not quantity times price) per product.
SELECT product_id,
       COALESCE(SUM(quantity), 0) AS total_quantity_sold,
       COALESCE(SUM(price), 0) AS total_revenue
FROM txn_history
WHERE product_id IS NOT NULL
GROUP BY product_id
