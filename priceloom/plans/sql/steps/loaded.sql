-- The clean table after the load of the latest load date.
-- uses: valid_rows
SELECT * EXCLUDE (listing_id, scraped_at) FROM listings
UNION ALL BY NAME
SELECT * EXCLUDE (load_date)
FROM valid_rows ANTI JOIN listings USING (item_id, snapshot_date)
WHERE load_date = (SELECT max(scraped_at)::DATE FROM raw_listings)
QUALIFY raw_id = min(raw_id) OVER (PARTITION BY item_id, snapshot_date)
