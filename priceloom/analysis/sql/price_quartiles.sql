SELECT item_id, snapshot_date, listing_title, category, price,
       ntile(4) OVER cheapest_first AS price_quartile
FROM listings
WINDOW cheapest_first AS (PARTITION BY category ORDER BY price, item_id, snapshot_date)
