SELECT item_condition, count(*) AS total_listings,
       count(*) / sum(count(*)) OVER () AS listing_share,
       avg(price) AS avg_price
FROM listings
GROUP BY item_condition
