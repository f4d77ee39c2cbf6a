WITH scoped AS (
    SELECT 'all' AS scope, NULL AS category, snapshot_date, price FROM listings
    UNION ALL
    SELECT 'category', category, snapshot_date, price FROM listings
), aged AS (
    SELECT *, max(snapshot_date) OVER (PARTITION BY scope, category) - snapshot_date AS days_ago
    FROM scoped
)
SELECT scope, category, max(snapshot_date) AS latest_date,
       avg(price) FILTER (days_ago = 0) AS current_avg,
       avg(price) FILTER (days_ago = 1) AS previous_avg,
       (current_avg - previous_avg) / nullif(previous_avg, 0) AS price_growth
FROM aged
GROUP BY scope, category
