-- uses: valid_rows, loaded
WITH reprocessed AS (
    SELECT * FROM valid_rows
    WHERE load_date BETWEEN DATE '2026-01-19' AND DATE '2026-01-25'
    QUALIFY raw_id = min(raw_id) OVER (PARTITION BY item_id, snapshot_date)
), backfilled AS (
    SELECT * FROM reprocessed
    UNION ALL BY NAME SELECT * FROM loaded ANTI JOIN reprocessed USING (item_id, snapshot_date)
), repaired AS (
    SELECT item_id, snapshot_date, price, price + coalesce(shipping_cost, 0) AS total_price,
           CASE WHEN price >= 100 THEN 'High' END AS price_bucket
    FROM backfilled
), stages AS (
    SELECT 'import' AS stage, * FROM listings
    UNION ALL BY NAME SELECT 'load' AS stage, * FROM loaded
    UNION ALL BY NAME SELECT 'backfill' AS stage, * FROM backfilled
    UNION ALL BY NAME SELECT unnest(['repair', 'compact']) AS stage, * FROM repaired
)
SELECT stage, snapshot_date, count(*) AS total_listings, count(DISTINCT item_id) AS distinct_items,
       coalesce(sum(price), 0) AS price_sum, coalesce(sum(total_price), 0) AS total_price_sum,
       count(*) FILTER (price_bucket = 'High') AS high_listings
FROM stages
GROUP BY stage, snapshot_date
