-- uses: records
SELECT raw_id, item_id AS raw_item_id, record ->> '$.price' AS raw_price,
       NULL::VARCHAR AS clean_item_id, NULL::DECIMAL(18, 2) AS clean_price
FROM records
WHERE NOT EXISTS (
    SELECT 1 FROM listings
    WHERE listings.item_id = records.item_id
      AND strftime(snapshot_date, '%Y-%m-%d') = (record ->> '$.snapshot_date')
)
