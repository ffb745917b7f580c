-- Category texts that differ from those of the product's last earlier file.
WITH lines AS (
    SELECT source_file, line_no, landed_at, product_id, category FROM product_archive
    UNION ALL
    SELECT source_file, line_no, landed_at, product_id, category FROM product_feed
), per_file AS (
    SELECT TRY_CAST(regexp_extract(product_id, '^([0-9]+)', 1) AS BIGINT) AS product_id, source_file,
           MIN(landed_at) AS landed_at, arg_max(category, line_no) AS new_category
    FROM lines
    WHERE regexp_matches(product_id, '^[0-9]+(\.0)?$') AND category IS NOT NULL
    GROUP BY 1, 2
), compared AS (
    SELECT *, LAG(new_category) OVER (PARTITION BY product_id ORDER BY landed_at, source_file) AS old_category
    FROM per_file
)
SELECT product_id, source_file, old_category, new_category,
       lower(replace(old_category, ' ', '')) = lower(replace(new_category, ' ', '')) AS spelling_only
FROM compared
WHERE old_category <> new_category
