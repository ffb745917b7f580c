-- Gaps in days between consecutive purchase days per customer.
WITH days AS (
    SELECT DISTINCT customer_id, CAST(transaction_date AS DATE) AS day
    FROM txn_history
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), gaps AS (
    SELECT customer_id, day,
           DATE_DIFF('day', LAG(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap
    FROM days
)
SELECT customer_id, COUNT(*) AS gaps, AVG(gap) AS mean_gap_days, MAX(gap) AS max_gap_days,
       ARG_MAX(gap, day) AS last_gap_days
FROM gaps
WHERE gap IS NOT NULL
GROUP BY customer_id
