-- Each sale under the category of its day and under the latest one, category text without case and extra spaces.
WITH lines AS (
    SELECT source_file, line_no, landed_at, product_id, category FROM product_archive
    UNION ALL SELECT source_file, line_no, landed_at, product_id, category FROM product_feed
), per_file AS (
    SELECT CAST(regexp_extract(trim(product_id), '^([0-9]+)', 1) AS BIGINT) AS product_id, source_file,
           MIN(landed_at) AS landed_at,
           trim(regexp_replace(lower(arg_max(category, line_no)), ' +', ' ', 'g'), ' ') AS category
    FROM lines
    WHERE category IS NOT NULL AND regexp_matches(trim(product_id), '^[0-9]+(\.0*)?$')
    GROUP BY 1, 2
), versions AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY landed_at, source_file) AS n,
           LEAD(landed_at) OVER (PARTITION BY product_id ORDER BY landed_at, source_file) AS until
    FROM per_file
), sold AS (
    SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, t.quantity * t.price AS revenue,
           v.category AS at_sale, l.category AS latest
    FROM txn_history t
    LEFT JOIN versions v ON v.product_id = t.product_id
        AND (v.n = 1 OR v.landed_at <= t.transaction_date) AND (v.until IS NULL OR v.until > t.transaction_date)
    LEFT JOIN versions l ON l.product_id = t.product_id AND l.until IS NULL
    WHERE t.transaction_date IS NOT NULL
), views AS (
    SELECT month, at_sale AS category, revenue AS a, NULL AS b FROM sold
    UNION ALL SELECT month, latest, NULL, revenue FROM sold
)
SELECT month, category, CAST(COALESCE(SUM(a), 0) AS DECIMAL(38, 2)) AS revenue_at_sale,
       CAST(COALESCE(SUM(b), 0) AS DECIMAL(38, 2)) AS revenue_latest
FROM views GROUP BY 1, 2
