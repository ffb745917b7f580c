-- Each customer's nearest default centroid after mean imputation and standardisation (as of 2025-01-01).
WITH features AS (
    SELECT customer_id,
           DATE_DIFF('day', MAX(CAST(transaction_date AS DATE)), DATE '2025-01-01') AS recency,
           COUNT(DISTINCT CAST(transaction_date AS DATE)) AS frequency,
           SUM(quantity * price) AS monetary
    FROM txn_history
    GROUP BY customer_id
), stats AS (
    SELECT AVG(recency) AS mr, AVG(frequency) AS mf, AVG(monetary) AS mm FROM features
), scaled AS (
    SELECT f.*, s.*,
           COALESCE(f.recency, s.mr) AS ir, COALESCE(f.frequency, s.mf) AS if_, COALESCE(CAST(f.monetary AS DOUBLE), s.mm) AS im
    FROM features f CROSS JOIN stats s
), dev AS (
    SELECT STDDEV_SAMP(ir) AS sr, STDDEV_SAMP(if_) AS sf, STDDEV_SAMP(im) AS sm FROM scaled
), z AS (
    SELECT s.customer_id, s.recency, s.frequency, s.monetary,
           (s.ir - s.mr) / d.sr AS zr, (s.if_ - s.mf) / d.sf AS zf, (s.im - s.mm) / d.sm AS zm,
           s.mr, s.mf, s.mm, d.sr, d.sf, d.sm
    FROM scaled s CROSS JOIN dev d
), centres AS (
    SELECT * FROM (VALUES (1, 30.0, 60.0, 50000.0), (2, 120.0, 20.0, 10000.0),
                          (3, 400.0, 6.0, 2000.0), (4, 800.0, 2.0, 300.0)) AS c(k, cr, cf, cm)
), distances AS (
    SELECT z.customer_id, z.recency, z.frequency, z.monetary, c.k,
           POWER(z.zr - (c.cr - z.mr) / z.sr, 2) + POWER(z.zf - (c.cf - z.mf) / z.sf, 2)
             + POWER(z.zm - (c.cm - z.mm) / z.sm, 2) AS d
    FROM z CROSS JOIN centres c
)
SELECT customer_id, recency, frequency, monetary, CAST(ARG_MIN(k, (d, k)) AS INTEGER) AS rfm_cluster
FROM distances
GROUP BY customer_id, recency, frequency, monetary
