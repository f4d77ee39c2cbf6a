WITH placed AS (
    SELECT *, count(*) OVER day AS n, row_number() OVER (day ORDER BY price) AS place
    FROM listings
    WINDOW day AS (PARTITION BY category, snapshot_date)
)
SELECT category, snapshot_date, count(*) AS total_listings, avg(price) AS avg_price,
       median(price::DOUBLE) AS median_price,
       avg(price) FILTER (place > n // 20 AND place <= n - n // 20) AS trimmed_avg_price
FROM placed
GROUP BY category, snapshot_date
