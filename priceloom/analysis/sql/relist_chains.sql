WITH RECURSIVE items AS (
    SELECT item_id, listing_title, seller_location, price, snapshot_date AS first_seen,
           max(snapshot_date) OVER (PARTITION BY item_id) AS last_seen
    FROM listings
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY item_id)
), predecessors AS (
    SELECT later.item_id, first(earlier.item_id ORDER BY earlier.last_seen DESC, earlier.item_id)
                              AS predecessor
    FROM items later
    JOIN items earlier
      ON earlier.listing_title = nullif(later.listing_title, '')
     AND earlier.seller_location IS NOT DISTINCT FROM later.seller_location
     AND later.first_seen - earlier.last_seen BETWEEN 1 AND 14
    GROUP BY later.item_id
), chains AS (
    SELECT item_id, item_id AS root_item_id, 0::BIGINT AS relist_depth
    FROM items ANTI JOIN predecessors USING (item_id)
    UNION ALL
    SELECT predecessors.item_id, root_item_id, relist_depth + 1
    FROM chains JOIN predecessors ON predecessor = chains.item_id
)
SELECT chains.*, own.last_seen - root.first_seen + 1 AS days_on_offer,
       own.price - root.price AS price_change
FROM chains
JOIN items own ON own.item_id = chains.item_id
JOIN items root ON root.item_id = root_item_id
