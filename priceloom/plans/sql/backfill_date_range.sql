-- uses: valid_rows
WITH reprocessed AS (
    SELECT * EXCLUDE (raw_id, load_date)
    FROM valid_rows
    WHERE load_date BETWEEN DATE '2026-01-19' AND DATE '2026-01-25'
    QUALIFY raw_id = min(raw_id) OVER (PARTITION BY item_id, snapshot_date)
)
SELECT reprocessed.*, CASE WHEN listing_id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM reprocessed LEFT JOIN listings USING (item_id, snapshot_date)
UNION ALL BY NAME
SELECT * EXCLUDE (listing_id, scraped_at), 'kept' AS outcome
FROM listings ANTI JOIN reprocessed USING (item_id, snapshot_date)
