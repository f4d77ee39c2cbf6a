WITH aged AS (SELECT *, snapshot_date - item_creation_date AS days FROM listings)
SELECT category,
       CASE WHEN days >= 365 THEN 'older' WHEN days >= 30 THEN 'year' WHEN days >= 7 THEN 'month'
            WHEN days >= 0 THEN 'week' ELSE 'unknown' END AS age_band,
       count(*) AS total_listings, avg(price) AS avg_price, median(price::DOUBLE) AS median_price
FROM aged
GROUP BY ALL
