SELECT item_id, snapshot_date, listing_title, category, price,
       coalesce(shipping_cost, 0) AS shipping_cost,
       price + coalesce(shipping_cost, 0) AS total_price,
       CASE WHEN coalesce(item_condition, '') = '' THEN 'Unknown'
            WHEN item_condition ILIKE '%new%' THEN 'New'
            WHEN item_condition ILIKE '%refurb%' THEN 'Refurbished'
            WHEN item_condition ILIKE '%used%' THEN 'Used'
            ELSE item_condition END AS item_condition,
       seller_location, item_creation_date,
       CASE WHEN price < 20 THEN 'Low' WHEN price < 100 THEN 'Mid' ELSE 'High' END AS price_bucket
FROM listings
