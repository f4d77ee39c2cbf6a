WITH scoped AS (
    SELECT 'all' AS scope, NULL AS snapshot_date, category, price FROM listings
    UNION ALL
    SELECT 'day', snapshot_date, category, price FROM listings
)
SELECT scope, snapshot_date, category, avg(price) AS avg_price, count(*) AS total_listings
FROM scoped
GROUP BY scope, snapshot_date, category
QUALIFY avg_price = max(avg_price) OVER (PARTITION BY scope, snapshot_date)
