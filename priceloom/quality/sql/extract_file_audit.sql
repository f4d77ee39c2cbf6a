-- uses: checked_files
SELECT file_id,
       CASE WHEN records IS NULL THEN 'broken' WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END
           AS outcome,
       len(records) AS record_count,
       CASE WHEN len(records) > 0 THEN nullif(
           first_value(file_id) OVER (PARTITION BY file_text ORDER BY loaded_at, file_id), file_id
       ) END AS repeat_of
FROM checked_files
