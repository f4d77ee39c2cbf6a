SELECT item_id, count(*) AS estimated_rows
FROM raw_listings
WHERE item_id <> ''
GROUP BY item_id
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
