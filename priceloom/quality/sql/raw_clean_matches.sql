-- uses: records
SELECT raw_id, records.item_id AS raw_item_id, record ->> '$.price' AS raw_price,
       listings.item_id AS clean_item_id, price AS clean_price
FROM records
LEFT JOIN listings
       ON listings.item_id = records.item_id
      AND strftime(snapshot_date, '%Y-%m-%d') = (record ->> '$.snapshot_date')
