-- Per-customer lifetime view.
SELECT customer_id,
       MIN(transaction_date) AS first_purchase,
       MAX(transaction_date) AS last_purchase,
       DATE_DIFF('day', CAST(MIN(transaction_date) AS DATE), CAST(MAX(transaction_date) AS DATE)) AS tenure_days,
       COUNT(*) AS lines,
       COUNT(DISTINCT CAST(transaction_date AS DATE)) AS purchase_days,
       SUM(quantity) AS units,
       SUM(quantity * price) AS revenue,
       CASE WHEN COUNT(DISTINCT CAST(transaction_date AS DATE)) = 0 THEN NULL
            ELSE CAST(SUM(quantity * price) AS DOUBLE) / COUNT(DISTINCT CAST(transaction_date AS DATE)) END
           AS revenue_per_day
FROM txn_history
WHERE customer_id IS NOT NULL
GROUP BY customer_id
