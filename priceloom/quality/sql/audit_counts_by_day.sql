-- uses: cleaned
WITH raw_keys AS (
    SELECT snapshot_date, nullif(raw_listings.item_id, '') AS item_id, count(*) AS sightings
    FROM raw_listings JOIN cleaned USING (raw_id)
    GROUP BY ALL
)
SELECT snapshot_date, coalesce(sum(sightings), 0)::BIGINT AS raw_rows,
       count(r.item_id) AS raw_keys, count(listing_id) AS clean_rows,
       count(r.item_id) FILTER (listing_id IS NULL) AS raw_only_keys,
       count(listing_id) FILTER (r.item_id IS NULL) AS clean_only_keys
FROM raw_keys r FULL JOIN listings USING (item_id, snapshot_date)
GROUP BY snapshot_date
