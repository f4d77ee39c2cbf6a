SELECT later.category, earlier.price_bucket AS from_bucket, later.price_bucket AS to_bucket,
       count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY later.category, earlier.price_bucket)
           AS move_share
FROM listings later
ASOF JOIN listings earlier
     ON later.item_id = earlier.item_id AND later.snapshot_date > earlier.snapshot_date
GROUP BY later.category, earlier.price_bucket, later.price_bucket
