-- Each raw row cleaned, with the reason if it is invalid.
-- uses: records
WITH texts AS (
    SELECT raw_id, raw_json, scraped_at, load_date, record,
           record ->> '$.price' AS price_text,
           record ->> '$.shipping_cost' AS shipping_text,
           record ->> '$.item_creation_date' AS created_text,
           record ->> '$.snapshot_date' AS snapshot_text,
           record ->> '$.condition' AS raw_condition,
           ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *' AS amount_shape,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3])'
           || '(:[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?'
           || '(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?' AS date_shape
    FROM records
)
SELECT raw_id, raw_json, scraped_at, load_date, raw_condition,
       record ->> '$.item_id' AS item_id,
       CASE WHEN regexp_full_match(snapshot_text, date_shape)
            THEN try_cast(snapshot_text[1:10] AS DATE) END AS snapshot_date,
       record ->> '$.listing_title' AS listing_title,
       record ->> '$.category' AS category,
       record ->> '$.currency' AS currency,
       CASE WHEN regexp_full_match(price_text, amount_shape)
            THEN try_cast(price_text AS DECIMAL(17, 2)) END::DECIMAL(18, 2) AS price,
       coalesce(CASE WHEN regexp_full_match(shipping_text, amount_shape)
                     THEN try_cast(shipping_text AS DECIMAL(17, 2)) END,
                0)::DECIMAL(18, 2) AS shipping_cost,
       (price + shipping_cost)::DECIMAL(18, 2) AS total_price,
       CASE WHEN coalesce(raw_condition, '') = '' THEN 'Unknown'
            WHEN raw_condition ILIKE '%new%' THEN 'New'
            WHEN raw_condition ILIKE '%refurb%' THEN 'Refurbished'
            WHEN raw_condition ILIKE '%used%' THEN 'Used'
            ELSE raw_condition END AS item_condition,
       record ->> '$.seller_location' AS seller_location,
       CASE WHEN regexp_full_match(created_text, date_shape)
            THEN try_cast(created_text[1:10] AS DATE) END AS item_creation_date,
       CASE WHEN price < 20 THEN 'Low' WHEN price < 100 THEN 'Mid'
            WHEN price >= 100 THEN 'High' END AS price_bucket,
       CASE WHEN coalesce(item_id, '') = '' THEN 'missing_item_id'
            WHEN price_text IS NULL THEN 'missing_price'
            WHEN price IS NULL THEN 'bad_price'
            WHEN snapshot_date IS NULL THEN 'bad_snapshot_date' END AS reason
FROM texts
