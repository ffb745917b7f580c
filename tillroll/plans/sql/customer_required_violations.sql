-- Landed customer lines with a missing id, name or email and the first failing column.
WITH lines AS (
    SELECT * EXCLUDE (copy) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, line_no) AS copy FROM customer_feed
    ) WHERE copy = 1 AND customer_id IS NOT NULL
), checked AS (
    SELECT source_file, line_no,
           CASE WHEN customer_id = '' THEN 'customer_id'
                WHEN name IS NULL OR name = '' THEN 'name'
                WHEN email IS NULL OR email = '' THEN 'email' END AS failed_column
    FROM lines
)
SELECT * FROM checked WHERE failed_column IS NOT NULL
