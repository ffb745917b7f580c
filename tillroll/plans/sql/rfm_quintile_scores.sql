-- Quintile scores 1..5 of named customers on recency, frequency and monetary value, as of 2025-01-01.
WITH features AS (
    SELECT customer_id,
           DATE_DIFF('day', MAX(CAST(transaction_date AS DATE)), DATE '2025-01-01') AS recency,
           COUNT(DISTINCT CAST(transaction_date AS DATE)) AS frequency,
           SUM(quantity * price) AS monetary
    FROM txn_history
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), scored AS (
    SELECT customer_id,
           CAST(NTILE(5) OVER (ORDER BY recency DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
           CAST(NTILE(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id) AS INTEGER) AS f_score,
           CAST(NTILE(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
    FROM features
)
SELECT customer_id, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code
FROM scored
