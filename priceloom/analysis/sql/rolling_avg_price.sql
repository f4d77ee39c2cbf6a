WITH days AS (
    SELECT category, snapshot_date, count(*) AS n, sum(price) AS total, avg(price) AS mean
    FROM listings GROUP BY category, snapshot_date
)
SELECT d.category, d.snapshot_date, count(*) AS days_present, sum(p.n)::BIGINT AS total_listings,
       sum(p.total) / sum(p.n) AS rolling_avg_price, stddev_samp(p.mean) AS volatility
FROM days d
JOIN days p ON p.category IS NOT DISTINCT FROM d.category
           AND d.snapshot_date - p.snapshot_date BETWEEN 0 AND 6
GROUP BY d.category, d.snapshot_date
