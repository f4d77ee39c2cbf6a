WITH days AS (
    SELECT 'category_avg_price' AS finding, category AS subject, snapshot_date,
           sum(price) * 100 AS part, count(*) * 100 AS whole
    FROM listings GROUP BY category, snapshot_date
    UNION ALL
    SELECT 'location_share', seller_location, snapshot_date,
           count(*), (sum(count(*)) OVER (PARTITION BY snapshot_date))::BIGINT
    FROM listings GROUP BY seller_location, snapshot_date
    UNION ALL
    SELECT 'free_shipping_rate', NULL, snapshot_date,
           count(*) FILTER (coalesce(shipping_cost, 0) = 0), count(*)
    FROM listings GROUP BY snapshot_date
    UNION ALL
    SELECT 'new_condition_rate', NULL, snapshot_date,
           count(*) FILTER (item_condition = 'New'), count(*)
    FROM listings GROUP BY snapshot_date
), ranked AS (
    SELECT *, part::DOUBLE / whole AS daily,
           rank() OVER (PARTITION BY finding, snapshot_date ORDER BY daily DESC) AS place
    FROM days
)
SELECT finding, subject, sum(part)::DOUBLE / sum(whole) AS overall_value,
       min(daily) AS lowest_value, max(daily) AS highest_value,
       count(*) AS snapshot_days, count(*) FILTER (place = 1) AS leading_days
FROM ranked
GROUP BY finding, subject
