-- uses: records
SELECT raw_id, load_date,
       record ->> '$.item_id' AS item_id,
       record ->> '$.listing_title' AS listing_title,
       record ->> '$.category' AS category,
       record ->> '$.price' AS price,
       record ->> '$.currency' AS currency,
       record ->> '$.shipping_cost' AS shipping_cost,
       record ->> '$.condition' AS condition,
       record ->> '$.seller_location' AS seller_location,
       record ->> '$.item_creation_date' AS item_creation_date,
       record ->> '$.snapshot_date' AS snapshot_date,
       record ->> '$.scraped_at' AS scraped_at
FROM records
