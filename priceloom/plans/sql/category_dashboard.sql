WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY category, seller_location) AS neighbours FROM listings
), marked AS (
    SELECT *, neighbours = max(neighbours) OVER (PARTITION BY category) AS is_top FROM counted
)
SELECT category, count(*) AS total_listings, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS price_spread,
       avg((price_bucket IS NOT DISTINCT FROM 'High')::INT) AS high_bucket_rate,
       avg(is_top::INT) AS top_location_share,
       avg(price) = max(avg(price)) OVER () AS is_top_category
FROM marked
GROUP BY category
