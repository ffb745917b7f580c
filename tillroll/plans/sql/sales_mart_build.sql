-- Every cleaned sale line with its customer's name, its product, the key of its date and its revenue.
SELECT t.*, c.name AS customer_name, p.product_name, p.category, d.date_id,
       CAST(t.quantity * t.price AS DECIMAL(38, 2)) AS revenue
FROM {transactions_etl} t
LEFT JOIN {customers_upsert} c ON c.customer_id = t.customer_id
LEFT JOIN (
    SELECT product_id, product_name, category FROM {products_upsert}
    QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY category, product_name) = 1
) p ON p.product_id = t.product_id
LEFT JOIN {date_dim_build} d ON d.date = DATE_TRUNC('day', t.transaction_date)
