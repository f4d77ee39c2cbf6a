SELECT category,
       count(*) FILTER (price_bucket = 'Low') AS low_listings,
       count(*) FILTER (price_bucket = 'Mid') AS mid_listings,
       count(*) FILTER (price_bucket = 'High') AS high_listings,
       count(*) - low_listings - mid_listings - high_listings AS other_listings,
       count(*) AS total_listings
FROM listings
GROUP BY category
