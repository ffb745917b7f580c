-- Every distinct sale row with the first day of its sale month.
SELECT DISTINCT customer_id, product_id, quantity, price, transaction_date, store_code, channel, receipt_no,
       CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month
FROM txn_history
