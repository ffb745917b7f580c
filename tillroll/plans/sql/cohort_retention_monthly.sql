-- Monthly acquisition cohorts and their activity in each later month.
WITH months AS (
    SELECT DISTINCT customer_id, CAST(DATE_TRUNC('month', transaction_date) AS DATE) AS month
    FROM txn_history
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM months GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month
), activity AS (
    SELECT c.cohort_month, CAST(DATE_DIFF('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
           COUNT(*) AS active
    FROM months m JOIN cohorts c USING (customer_id)
    GROUP BY 1, 2
)
SELECT a.cohort_month, a.month_offset, s.cohort_size, a.active,
       CAST(a.active AS DOUBLE) / s.cohort_size AS retention
FROM activity a JOIN sizes s USING (cohort_month)
