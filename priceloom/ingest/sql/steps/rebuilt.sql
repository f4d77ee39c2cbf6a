-- The first valid raw row of each item and day.
-- uses: valid_rows
SELECT * EXCLUDE (load_date)
FROM valid_rows
QUALIFY raw_id = min(raw_id) OVER (PARTITION BY item_id, snapshot_date)
