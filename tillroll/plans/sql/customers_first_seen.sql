-- The first line per integer customer id across all files, in landing and line order.
WITH keyed AS (
    SELECT *, CASE WHEN regexp_matches(customer_id, '^[0-9]+(\.0)?$')
                   THEN TRY_CAST(regexp_extract(customer_id, '^([0-9]+)', 1) AS BIGINT) END AS cid
    FROM customer_feed
), ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY cid ORDER BY landed_at, source_file, line_no) AS n
    FROM keyed WHERE cid IS NOT NULL
)
SELECT cid AS customer_id, source_file, line_no, name, email FROM ordered WHERE n = 1
