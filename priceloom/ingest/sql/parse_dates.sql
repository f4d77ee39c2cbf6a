-- uses: cleaned
SELECT raw_id, item_creation_date, snapshot_date, snapshot_date - item_creation_date AS age_days
FROM cleaned
