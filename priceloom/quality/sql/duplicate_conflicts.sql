-- uses: cleaned
SELECT item_id, snapshot_date, count(*) AS raw_rows,
       min(raw_id) AS kept_raw_id, arg_min(price, raw_id) AS kept_price,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT price) AS distinct_prices,
       count(DISTINCT category) + max((category IS NULL)::INT) AS distinct_categories,
       count(DISTINCT scraped_at) AS loads
FROM cleaned
WHERE reason IS NULL
GROUP BY item_id, snapshot_date
HAVING count(*) > 1
