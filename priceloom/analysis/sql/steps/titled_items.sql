-- Each item's latest row with the different words of its title.
SELECT item_id, category, price,
       list_distinct(regexp_extract_all(lower(listing_title), '[^ \t\n\x0B\f\r]+')) AS words
FROM listings
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY item_id)
