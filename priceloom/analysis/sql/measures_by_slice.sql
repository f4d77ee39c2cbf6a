SELECT ['category_day', 'category', 'day', 'all'][grouping(category, snapshot_date) + 1] AS scope,
       category, snapshot_date, count(*) AS total_listings, avg(price) AS avg_price,
       max(price) - min(price) AS price_spread,
       avg((coalesce(shipping_cost, 0) = 0)::INT) AS free_shipping_rate,
       avg((item_condition IS NOT DISTINCT FROM 'New')::INT) AS new_condition_rate,
       avg((price_bucket IS NOT DISTINCT FROM 'High')::INT) AS high_bucket_rate
FROM listings
GROUP BY CUBE (category, snapshot_date)
HAVING count(*) > 0
