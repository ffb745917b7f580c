-- Per landed customers file: distinct lines with an id, duplicate lines removed, and the first failed check.
WITH lines AS (
    SELECT * EXCLUDE (copy) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, line_no) AS copy FROM customer_feed
    ) WHERE copy = 1 AND customer_id IS NOT NULL
), checked AS (
    SELECT *,
           CASE WHEN regexp_matches(customer_id, '^[0-9]+(\.0)?$')
                THEN TRY_CAST(regexp_extract(customer_id, '^([0-9]+)', 1) AS BIGINT) END AS cid,
           customer_id = '' OR name IS NULL OR name = '' OR email IS NULL OR email = '' AS missing
    FROM lines
), first_lines AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, cid ORDER BY line_no) AS n
        FROM checked WHERE cid IS NOT NULL
    ) WHERE n = 1
), kept AS (
    SELECT source_file, COUNT(*) AS kept,
           COUNT(*) FILTER (WHERE email IS NULL OR NOT regexp_matches(email, '^[^@]+@[^@]+\.[^@]+')) AS bad_emails
    FROM first_lines GROUP BY source_file
), per_file AS (
    SELECT source_file, MIN(landed_at) AS landed_at, COUNT(*) AS lines,
           COUNT(*) FILTER (WHERE missing) AS missing, COUNT(*) FILTER (WHERE cid IS NULL) AS bad_ids
    FROM checked GROUP BY source_file
)
SELECT p.source_file, p.landed_at, p.lines, p.lines - COALESCE(k.kept, 0) AS duplicates_removed,
       CASE WHEN p.missing > 0 THEN 'required fields'
            WHEN p.bad_ids > 0 THEN 'customer id not an integer'
            WHEN COALESCE(k.bad_emails, 0) > 0 THEN 'email format' END AS failed_check
FROM per_file p LEFT JOIN kept k USING (source_file)
