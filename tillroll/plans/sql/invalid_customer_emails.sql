-- First line per customer id in each file whose email is null or malformed.
WITH lines AS (
    SELECT * EXCLUDE (copy) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, line_no) AS copy FROM customer_feed
    ) WHERE copy = 1 AND customer_id IS NOT NULL
), keyed AS (
    SELECT *, CASE WHEN regexp_matches(customer_id, '^[0-9]+(\.0)?$')
                   THEN TRY_CAST(regexp_extract(customer_id, '^([0-9]+)', 1) AS BIGINT) END AS cid
    FROM lines
), firsts AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, cid ORDER BY line_no) AS n
        FROM keyed WHERE cid IS NOT NULL
    ) WHERE n = 1
)
SELECT source_file, line_no, cid AS customer_id, email
FROM firsts
WHERE email IS NULL OR NOT regexp_matches(email, '^[^@]+@[^@]+\.[^@]+')
