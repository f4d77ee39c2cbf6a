WITH periods AS (
    SELECT category, year(snapshot_date) AS snapshot_year, month(snapshot_date) AS snapshot_month,
           count(*) AS total_listings, count(DISTINCT item_id) AS distinct_items,
           count(DISTINCT snapshot_date) AS snapshot_days, (sum(price) * 100)::HUGEINT AS cents
    FROM listings
    GROUP BY category, snapshot_year, ROLLUP (snapshot_month)
)
SELECT * EXCLUDE (cents),
       ((2 * cents + sign(cents) * total_listings) // (2 * total_listings))::BIGINT * 0.01
           AS avg_price
FROM periods
