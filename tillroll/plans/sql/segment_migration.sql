-- Movement of named customers between the default segments from 2024-01-01 to 2025-01-01.
WITH centres AS (
    SELECT * FROM (VALUES (1, 30.0, 60.0, 50000.0), (2, 120.0, 20.0, 10000.0),
                          (3, 400.0, 6.0, 2000.0), (4, 800.0, 2.0, 300.0)) AS c(k, cr, cf, cm)
), a_features AS (
    SELECT customer_id,
           DATE_DIFF('day', MAX(CAST(transaction_date AS DATE)), DATE '2024-01-01') AS recency,
           COUNT(DISTINCT CAST(transaction_date AS DATE)) AS frequency,
           SUM(quantity * price) AS monetary
    FROM txn_history
    WHERE transaction_date < TIMESTAMP '2024-01-01 00:00:00'
    GROUP BY customer_id
), a_stats AS (
    SELECT AVG(recency) AS mr, AVG(frequency) AS mf, AVG(monetary) AS mm FROM a_features
), a_imputed AS (
    SELECT f.customer_id, s.mr, s.mf, s.mm,
           COALESCE(f.recency, s.mr) AS ir, COALESCE(f.frequency, s.mf) AS if_,
           COALESCE(CAST(f.monetary AS DOUBLE), s.mm) AS im
    FROM a_features f CROSS JOIN a_stats s
), a_dev AS (
    SELECT STDDEV_SAMP(ir) AS sr, STDDEV_SAMP(if_) AS sf, STDDEV_SAMP(im) AS sm FROM a_imputed
), a_distances AS (
    SELECT i.customer_id, c.k,
           POWER((i.ir - i.mr) / d.sr - (c.cr - i.mr) / d.sr, 2)
             + POWER((i.if_ - i.mf) / d.sf - (c.cf - i.mf) / d.sf, 2)
             + POWER((i.im - i.mm) / d.sm - (c.cm - i.mm) / d.sm, 2) AS dist
    FROM a_imputed i CROSS JOIN a_dev d CROSS JOIN centres c
), a_labels AS (
    SELECT customer_id, CAST(ARG_MIN(k, (dist, k)) AS INTEGER) AS cluster
    FROM a_distances GROUP BY customer_id
), b_features AS (
    SELECT customer_id,
           DATE_DIFF('day', MAX(CAST(transaction_date AS DATE)), DATE '2025-01-01') AS recency,
           COUNT(DISTINCT CAST(transaction_date AS DATE)) AS frequency,
           SUM(quantity * price) AS monetary
    FROM txn_history
    WHERE transaction_date < TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY customer_id
), b_stats AS (
    SELECT AVG(recency) AS mr, AVG(frequency) AS mf, AVG(monetary) AS mm FROM b_features
), b_imputed AS (
    SELECT f.customer_id, s.mr, s.mf, s.mm,
           COALESCE(f.recency, s.mr) AS ir, COALESCE(f.frequency, s.mf) AS if_,
           COALESCE(CAST(f.monetary AS DOUBLE), s.mm) AS im
    FROM b_features f CROSS JOIN b_stats s
), b_dev AS (
    SELECT STDDEV_SAMP(ir) AS sr, STDDEV_SAMP(if_) AS sf, STDDEV_SAMP(im) AS sm FROM b_imputed
), b_distances AS (
    SELECT i.customer_id, c.k,
           POWER((i.ir - i.mr) / d.sr - (c.cr - i.mr) / d.sr, 2)
             + POWER((i.if_ - i.mf) / d.sf - (c.cf - i.mf) / d.sf, 2)
             + POWER((i.im - i.mm) / d.sm - (c.cm - i.mm) / d.sm, 2) AS dist
    FROM b_imputed i CROSS JOIN b_dev d CROSS JOIN centres c
), b_labels AS (
    SELECT customer_id, CAST(ARG_MIN(k, (dist, k)) AS INTEGER) AS cluster
    FROM b_distances GROUP BY customer_id
)
SELECT a.cluster AS cluster_from, b.cluster AS cluster_to, COUNT(*) AS customers
FROM b_labels b LEFT JOIN a_labels a ON a.customer_id = b.customer_id
WHERE b.customer_id IS NOT NULL
GROUP BY 1, 2
