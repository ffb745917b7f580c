-- First and last sale, sale lines and distinct buyers per product.
SELECT product_id, MIN(transaction_date) AS first_sale, MAX(transaction_date) AS last_sale,
       COUNT(*) AS lines, COUNT(DISTINCT customer_id) AS buyers
FROM txn_history
WHERE product_id IS NOT NULL
GROUP BY product_id
