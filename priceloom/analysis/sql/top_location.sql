WITH scoped AS (
    SELECT 'all' AS scope, NULL AS category, seller_location FROM listings
    UNION ALL
    SELECT 'category', category, seller_location FROM listings
), winners AS (
    SELECT scope, category, seller_location, count(*) AS total_listings,
           count(*) / sum(count(*)) OVER (PARTITION BY scope, category) AS own_share
    FROM scoped
    GROUP BY scope, category, seller_location
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY scope, category)
)
SELECT * EXCLUDE (own_share),
       sum(own_share) OVER (PARTITION BY scope, category) AS top_location_share
FROM winners
