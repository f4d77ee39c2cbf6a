-- The valid raw rows in the shape of the clean table.
-- uses: cleaned
SELECT item_id, snapshot_date, listing_title, category, price, shipping_cost, total_price,
       item_condition, seller_location, item_creation_date, price_bucket, raw_id, load_date
FROM cleaned
WHERE reason IS NULL
