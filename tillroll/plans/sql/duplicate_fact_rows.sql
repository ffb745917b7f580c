-- Sale rows stored more than once, all columns equal (nulls equal).
SELECT customer_id, product_id, quantity, price, transaction_date, store_code, channel, receipt_no,
       COUNT(*) AS copies
FROM txn_history
GROUP BY ALL
HAVING COUNT(*) >= 2
