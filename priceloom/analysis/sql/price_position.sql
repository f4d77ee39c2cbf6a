SELECT own.item_id, own.snapshot_date, own.price, count(rival.price) AS rivals,
       count(*) FILTER (rival.price < own.price) AS cheaper_rivals,
       count(*) FILTER (abs(rival.price - own.price) * 20 <= abs(own.price)) AS close_rivals,
       max(rival.price) FILTER (rival.price < own.price) AS next_lower_price
FROM listings own
LEFT JOIN listings rival
       ON rival.snapshot_date = own.snapshot_date
      AND rival.category IS NOT DISTINCT FROM own.category
      AND rival.item_condition IS NOT DISTINCT FROM own.item_condition
      AND rival.listing_id <> own.listing_id
GROUP BY own.listing_id, own.item_id, own.snapshot_date, own.price
