WITH steps AS (
    SELECT item_id, snapshot_date, price,
           lag(snapshot_date) OVER item AS previous_date, lag(price) OVER item AS previous_price,
           (previous_price::DECIMAL(24, 2) * 100)::HUGEINT AS base,
           (price::DECIMAL(24, 2) * 100)::HUGEINT - base AS step
    FROM listings
    WINDOW item AS (PARTITION BY item_id ORDER BY snapshot_date)
)
SELECT * EXCLUDE (base, step),
       ((20000 * step + sign(step) * abs(base)) // (2 * nullif(base, 0)))::DECIMAL(24, 0) * 0.01
           AS pct_change
FROM steps
WHERE step <> 0
