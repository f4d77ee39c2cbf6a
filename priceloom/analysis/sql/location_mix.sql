SELECT category, seller_location, count(*) AS total_listings,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS listing_share,
       rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS location_rank
FROM listings
GROUP BY category, seller_location
