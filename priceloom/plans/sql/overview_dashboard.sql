WITH aged AS (SELECT *, max(snapshot_date) OVER () - snapshot_date AS days_ago FROM listings)
SELECT count(*) AS total_listings, avg(price) AS avg_price,
       avg((coalesce(shipping_cost, 0) = 0)::INT) AS free_shipping_rate,
       avg((item_condition IS NOT DISTINCT FROM 'New')::INT) AS new_condition_rate,
       max(snapshot_date) AS latest_date,
       avg(price) FILTER (days_ago = 0) / nullif(avg(price) FILTER (days_ago = 1), 0) - 1
           AS price_growth
FROM aged
