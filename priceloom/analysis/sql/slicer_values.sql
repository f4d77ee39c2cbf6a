WITH offered AS (
    SELECT snapshot_date,
           unnest(['category', 'item_condition', 'seller_location', 'price_bucket']) AS slicer,
           unnest([category, item_condition, seller_location, price_bucket]) AS slicer_value
    FROM listings
)
SELECT slicer, slicer_value, count(*) AS total_listings,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM offered
GROUP BY slicer, slicer_value
