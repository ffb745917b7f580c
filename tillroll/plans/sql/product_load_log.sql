-- Per landed products file: usable lines and the failed check.
WITH lines AS (
    SELECT * EXCLUDE (copy) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, line_no) AS copy FROM product_feed
    ) WHERE copy = 1 AND product_id IS NOT NULL AND product_id <> ''
), cleaned AS (
    SELECT source_file, line_no, landed_at,
           CASE WHEN regexp_matches(product_id, '^[0-9]+(\.0)?$')
                THEN TRY_CAST(regexp_extract(product_id, '^([0-9]+)', 1) AS BIGINT) END AS product_id,
           COALESCE(product_name, 'Unknown Product') AS product_name,
           COALESCE(category, 'Unknown Category') AS category
    FROM lines
), failed AS (
    SELECT DISTINCT source_file FROM cleaned
    WHERE product_id IS NULL
       OR (source_file, product_id) IN (
            SELECT (source_file, product_id) FROM cleaned WHERE product_id IS NOT NULL
            GROUP BY source_file, product_id HAVING COUNT(*) > 1)
), kept AS (
    SELECT * FROM cleaned WHERE source_file NOT IN (SELECT source_file FROM failed)
), per_id AS (
    SELECT source_file, product_id, COUNT(*) AS n FROM cleaned GROUP BY source_file, product_id
)
SELECT source_file, SUM(n) AS lines,
       CASE WHEN COUNT(*) FILTER (WHERE n > 1 AND product_id IS NOT NULL) > 0 THEN 'repeated product id'
            WHEN SUM(CASE WHEN product_id IS NULL THEN n ELSE 0 END) > 0 THEN 'product id not an integer' END
           AS failed_check
FROM per_id GROUP BY source_file
