-- Products listed more than once in the dimension, with their distinct versions.
SELECT product_id, COUNT(*) AS row_count, COUNT(DISTINCT (product_name, category)) AS versions
FROM product_dim
GROUP BY product_id
HAVING COUNT(*) >= 2
