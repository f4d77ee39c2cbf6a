WITH reports AS (
    SELECT * FROM item_endings QUALIFY ending_id = max(ending_id) OVER (PARTITION BY item_id)
), items AS (
    SELECT category, ended_date, sold_price, price, outcome IS NOT DISTINCT FROM 'sold' AS is_sold,
           is_sold AND sold_price > 0 AND price > 0 AS is_priced,
           min(snapshot_date) OVER (PARTITION BY item_id) AS first_seen
    FROM reports JOIN listings USING (item_id)
    WHERE snapshot_date <= ended_date
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date DESC, listing_id) = 1
)
SELECT category, year(ended_date) AS ended_year, month(ended_date) AS ended_month,
       count(*) AS ended_items, count(*) FILTER (is_sold) AS sold_items,
       avg(is_sold::INT) AS sell_through,
       avg(ended_date - first_seen) FILTER (is_sold) AS avg_days_to_sale,
       median(sold_price::DOUBLE) FILTER (is_priced) AS median_sold_price,
       sum(sold_price) FILTER (is_priced)::DOUBLE / sum(price) FILTER (is_priced)::DOUBLE
           AS paid_share
FROM items
GROUP BY ALL
