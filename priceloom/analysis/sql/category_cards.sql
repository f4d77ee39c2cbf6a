WITH dearest AS (
    SELECT category, avg(price) AS mean FROM listings GROUP BY category
    QUALIFY mean = max(mean) OVER ()
), commonest AS (
    SELECT seller_location, count(*) / sum(count(*)) OVER () AS share
    FROM listings GROUP BY seller_location
    QUALIFY count(*) = max(count(*)) OVER ()
)
SELECT 'top_category' AS card, category AS label, mean AS figure FROM dearest
UNION ALL
SELECT 'top_location', seller_location, sum(share) OVER () FROM commonest
UNION ALL
SELECT 'price_spread', NULL, max(price) - min(price) FROM listings
UNION ALL
SELECT 'high_bucket_rate', NULL, avg((price_bucket IS NOT DISTINCT FROM 'High')::INT) FROM listings
