WITH marked AS (SELECT *, shipping_cost IS NOT DISTINCT FROM 0 AS is_free FROM listings)
SELECT category, item_condition,
       count(*) FILTER (is_free) AS free_listings, count(*) FILTER (NOT is_free) AS paid_listings,
       avg(price) FILTER (is_free) AS free_avg_price,
       avg(price) FILTER (NOT is_free) AS paid_avg_price,
       CASE WHEN free_listings > 0 AND paid_listings > 0 AND min(price) < max(price)
            THEN corr(price, is_free::INT) END AS correlation
FROM marked
GROUP BY category, item_condition
