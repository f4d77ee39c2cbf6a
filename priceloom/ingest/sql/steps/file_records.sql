-- The raw table that loading all extract files gives.
-- uses: checked_files
WITH elements AS (
    SELECT file_id, loaded_at,
           unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM checked_files
)
SELECT file_id, record_no,
       row_number() OVER (ORDER BY loaded_at, file_id, record_no) AS raw_id,
       record ->> '$.item_id' AS item_id,
       record::VARCHAR AS raw_json,
       loaded_at AS scraped_at
FROM elements
