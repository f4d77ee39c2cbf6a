-- uses: loaded
SELECT item_id, snapshot_date, listing_title, category, price, shipping_cost, total_price,
       item_condition, seller_location, item_creation_date, price_bucket, raw_id
FROM loaded
