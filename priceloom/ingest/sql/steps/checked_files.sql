-- Each extract file with its records, which are null unless it is a JSON array of objects.
WITH valid AS (
    SELECT *, CASE WHEN json_valid(file_text) THEN file_text END AS document FROM extract_files
), arrays AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY'
                   THEN json_extract(document, '$[*]') END AS parts
    FROM valid
)
SELECT file_id, loaded_at, file_text,
       CASE WHEN len([part FOR part IN parts IF json_type(part) = 'OBJECT']) = len(parts)
            THEN parts END AS records
FROM arrays
