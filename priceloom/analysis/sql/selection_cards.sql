WITH names AS (
    SELECT unnest(['all', 'january', 'resale', 'one_day', 'stargazing']) AS selection
), undated AS (
    SELECT * FROM names, listings
    WHERE CASE selection
        WHEN 'january' THEN category IN ('Gadgets', 'House & Yard')
        WHEN 'resale' THEN item_condition IN ('Used', 'Refurbished')
            AND (seller_location IN ('CN', 'GB') OR seller_location IS NULL)
        WHEN 'one_day' THEN price_bucket = 'High'
        WHEN 'stargazing' THEN category = 'Stargazing'
        ELSE true END
), selected AS (
    SELECT * FROM undated
    WHERE CASE selection
        WHEN 'january' THEN snapshot_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
        WHEN 'one_day' THEN snapshot_date = DATE '2026-02-03'
        ELSE true END
), figures AS (
    SELECT selection, count(*) AS total, avg(price) AS avg_price,
           max(price) - min(price) AS price_spread,
           avg((coalesce(shipping_cost, 0) = 0)::INT) AS free_shipping_rate,
           avg((item_condition IS NOT DISTINCT FROM 'New')::INT) AS new_condition_rate,
           avg((price_bucket IS NOT DISTINCT FROM 'High')::INT) AS high_bucket_rate,
           max(snapshot_date) AS latest_date
    FROM selected GROUP BY selection
), growth AS (
    SELECT selection, avg(price) FILTER (snapshot_date = latest_date)
        / nullif(avg(price) FILTER (snapshot_date = latest_date - 1), 0) - 1 AS price_growth
    FROM undated JOIN figures USING (selection) GROUP BY selection
), dearest AS (
    SELECT selection, list(category ORDER BY category NULLS LAST) AS leaders
    FROM (SELECT selection, category FROM selected GROUP BY selection, category
          QUALIFY rank() OVER (PARTITION BY selection ORDER BY avg(price) DESC) = 1)
    GROUP BY selection
), busiest AS (
    SELECT selection, list(seller_location ORDER BY seller_location NULLS LAST) AS leaders,
           sum(own) AS together
    FROM (SELECT selection, seller_location, count(*) AS own FROM selected
          GROUP BY selection, seller_location
          QUALIFY rank() OVER (PARTITION BY selection ORDER BY own DESC) = 1)
    GROUP BY selection
)
SELECT selection, coalesce(total, 0) AS total_listings, avg_price, price_spread,
       free_shipping_rate, new_condition_rate, high_bucket_rate, latest_date, price_growth,
       coalesce(dearest.leaders, []) AS top_categories,
       coalesce(busiest.leaders, []) AS top_locations, together / total AS top_location_share
FROM names LEFT JOIN figures USING (selection) LEFT JOIN growth USING (selection)
     LEFT JOIN dearest USING (selection) LEFT JOIN busiest USING (selection)
