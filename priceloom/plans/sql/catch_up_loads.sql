-- uses: cleaned
WITH judged AS (
    SELECT load_date, reason,
           reason IS NULL AND listing_id IS NULL AND row_number() OVER (
               PARTITION BY item_id, snapshot_date, reason ORDER BY load_date, raw_id
           ) = 1 AS is_inserted
    FROM cleaned LEFT JOIN listings USING (item_id, snapshot_date)
)
SELECT load_date, count(*) AS raw_rows, count(reason) AS skipped_rows,
       count(*) FILTER (is_inserted) AS inserted_rows,
       count(*) FILTER (reason IS NULL AND NOT is_inserted) AS conflict_rows
FROM judged
GROUP BY load_date
