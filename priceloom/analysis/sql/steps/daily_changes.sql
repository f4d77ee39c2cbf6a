-- Each category's daily mean against the previous one; both roundings are done in whole cents.
WITH days AS (
    SELECT category, snapshot_date, count(*) AS n, (sum(price) * 100)::HUGEINT AS cents
    FROM listings GROUP BY category, snapshot_date
), means AS (
    SELECT *, (2 * cents + sign(cents) * n) // (2 * n) AS mean,
           lag(mean) OVER (PARTITION BY category ORDER BY snapshot_date) AS previous
    FROM days
)
SELECT category, snapshot_date, n AS total_listings,
       mean::BIGINT * 0.01 AS avg_price,
       previous::BIGINT * 0.01 AS previous_avg_price,
       ((20000 * (mean - previous) + sign(mean - previous) * abs(previous))
        // (2 * nullif(previous, 0)))::DECIMAL(24, 0) * 0.01 AS pct_change
FROM means
