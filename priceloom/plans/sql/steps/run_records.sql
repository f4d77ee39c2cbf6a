-- The raw table that loading the flat records of all runs gives.
-- uses: flat_records
SELECT row_number() OVER (ORDER BY run_id, pull_order, category_id, record_no) AS raw_id,
       run_id, item_id, scraped_at,
       json_object('item_id', item_id, 'listing_title', listing_title, 'category', category,
                   'price', price, 'shipping_cost', shipping_cost, 'condition', item_condition,
                   'seller_location', seller_location, 'item_creation_date', item_creation_date,
                   'snapshot_date', snapshot_date)::VARCHAR AS raw_json
FROM flat_records
