SELECT count(*) AS total_listings, count(DISTINCT item_id) AS distinct_items,
       avg(price) AS avg_price, max(price) - min(price) AS price_spread,
       avg((coalesce(shipping_cost, 0) = 0)::INT) AS free_shipping_rate
FROM listings
WHERE category IN ('Gadgets', 'House & Yard')
  AND snapshot_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
