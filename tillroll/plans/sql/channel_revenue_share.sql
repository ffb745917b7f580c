-- Each channel's revenue and its share of the year's revenue.
WITH per_channel AS (
    SELECT CAST(YEAR(transaction_date) AS INTEGER) AS year, channel,
           COALESCE(SUM(quantity * price), 0) AS revenue
    FROM txn_history
    WHERE transaction_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT year, channel, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM per_channel
