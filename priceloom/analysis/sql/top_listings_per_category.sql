SELECT category, row_number() OVER dearest_first AS place,
       item_id, snapshot_date, listing_title, price
FROM listings
WINDOW dearest_first AS (PARTITION BY category ORDER BY price DESC, item_id, snapshot_date)
QUALIFY place <= 3
