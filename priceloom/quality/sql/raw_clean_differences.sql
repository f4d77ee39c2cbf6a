-- uses: rebuilt
WITH stored_values AS (
    FROM (SELECT item_id, snapshot_date,
                 COLUMNS(* EXCLUDE (item_id, snapshot_date, listing_id, scraped_at))::VARCHAR
          FROM listings)
    UNPIVOT INCLUDE NULLS (
        stored_value FOR field_name IN (COLUMNS(* EXCLUDE (item_id, snapshot_date)))
    )
), rebuilt_values AS (
    FROM (SELECT item_id, snapshot_date,
                 COLUMNS(* EXCLUDE (item_id, snapshot_date, raw_id))::VARCHAR
          FROM rebuilt)
    UNPIVOT INCLUDE NULLS (
        rebuilt_value FOR field_name IN (COLUMNS(* EXCLUDE (item_id, snapshot_date)))
    )
)
SELECT item_id, snapshot_date, field_name, stored_value, rebuilt_value
FROM stored_values JOIN rebuilt_values USING (item_id, snapshot_date, field_name)
WHERE stored_value IS DISTINCT FROM rebuilt_value
