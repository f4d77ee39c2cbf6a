-- The first 2,000 items of each pull that come before its first bad page.
-- uses: saved_pages
WITH usable AS (
    SELECT * FROM saved_pages JOIN categories USING (category_id)
    QUALIFY bool_and(outcome = 'ok') OVER (PARTITION BY run_id, category_id ORDER BY page_offset)
), elements AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM usable
)
SELECT run_id, category, pull_order, category_id,
       row_number() OVER (PARTITION BY run_id, category_id ORDER BY page_offset, place)
           AS record_no,
       item ->> '$.itemId' AS item_id,
       item ->> '$.title' AS listing_title,
       item ->> '$.price.value' AS price,
       item ->> '$.price.currency' AS currency,
       CASE WHEN json_array_length(item, '$.shippingOptions') > 0
            THEN item ->> '$.shippingOptions[0].shippingCost.value' ELSE '0' END AS shipping_cost,
       item ->> '$.condition' AS item_condition,
       item ->> '$.itemLocation.country' AS seller_location,
       item ->> '$.itemCreationDate' AS item_creation_date,
       fetched_at::DATE AS snapshot_date,
       fetched_at AS scraped_at
FROM elements
QUALIFY record_no <= 2000
