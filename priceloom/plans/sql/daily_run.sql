-- uses: run_records as raw_listings, rebuilt
SELECT rebuilt.* EXCLUDE (raw_id), run_id
FROM rebuilt
ANTI JOIN listings USING (item_id, snapshot_date)
JOIN raw_listings USING (raw_id)
