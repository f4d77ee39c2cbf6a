SELECT l.item_id, l.snapshot_date, l.price, earlier.snapshot_date AS earlier_date,
       earlier.price AS earlier_price, l.price - earlier.price AS price_difference
FROM listings l
ASOF LEFT JOIN listings earlier
     ON l.item_id = earlier.item_id AND l.snapshot_date - 7 >= earlier.snapshot_date
