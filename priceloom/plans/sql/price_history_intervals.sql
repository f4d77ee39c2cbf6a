WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date)
              - row_number() OVER (PARTITION BY item_id, price, shipping_cost
                                   ORDER BY snapshot_date) AS island
    FROM listings
)
SELECT item_id, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY item_id ORDER BY min(snapshot_date)) AS valid_to,
       max(snapshot_date) AS last_seen, price, shipping_cost, count(*) AS snapshots
FROM islands
GROUP BY item_id, price, shipping_cost, island
