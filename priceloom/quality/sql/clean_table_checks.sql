WITH outcomes AS (
    SELECT item_id, snapshot_date, unnest([
        CASE WHEN item_id = '' THEN 'empty_item_id' END,
        CASE WHEN price <= 0 THEN 'price_not_positive' END,
        CASE WHEN shipping_cost IS NULL THEN 'missing_shipping' END,
        CASE WHEN total_price IS DISTINCT FROM price + coalesce(shipping_cost, 0)
             THEN 'wrong_total' END,
        CASE WHEN price_bucket IS DISTINCT FROM
                  if(price < 20, 'Low', if(price < 100, 'Mid', 'High'))
             THEN 'wrong_bucket' END,
        CASE WHEN coalesce(item_condition, '') = ''
                  OR regexp_matches(lower(item_condition), 'new|refurb|used')
                     AND item_condition NOT IN ('New', 'Refurbished', 'Used')
             THEN 'unclean_condition' END,
        CASE WHEN category IS NULL OR category NOT IN (SELECT category FROM categories)
             THEN 'unknown_category' END,
        CASE WHEN item_creation_date > snapshot_date THEN 'created_after_snapshot' END
    ]) AS check_name
    FROM listings
)
SELECT * FROM outcomes WHERE check_name IS NOT NULL
