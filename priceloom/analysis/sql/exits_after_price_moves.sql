WITH steps AS (
    SELECT category, snapshot_date,
           CASE sign(price - lag(price) OVER (PARTITION BY item_id ORDER BY snapshot_date))
               WHEN -1 THEN 'cut' WHEN 0 THEN 'held' WHEN 1 THEN 'raised' END AS price_move,
           NOT EXISTS (
               SELECT 1 FROM listings later
               WHERE later.item_id = l.item_id
                 AND later.snapshot_date - l.snapshot_date BETWEEN 1 AND 7
           ) AS is_gone
    FROM listings l
)
SELECT category, price_move, count(*) AS total_listings,
       count(*) FILTER (is_gone) AS gone_listings, avg(is_gone::INT) AS gone_rate
FROM steps
WHERE price_move IS NOT NULL AND snapshot_date <= (SELECT max(snapshot_date) - 7 FROM listings)
GROUP BY category, price_move
