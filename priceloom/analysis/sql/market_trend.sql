SELECT snapshot_date, count(*) AS total_listings, avg(price) AS avg_price,
       avg((coalesce(shipping_cost, 0) = 0)::INT) AS free_shipping_rate,
       avg(shipping_cost) FILTER (shipping_cost > 0) AS avg_paid_shipping
FROM listings
GROUP BY snapshot_date
