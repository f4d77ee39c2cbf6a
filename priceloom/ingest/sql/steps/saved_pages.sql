-- Each distinct page, with its results as a list of JSON values.
WITH checked AS (
    SELECT DISTINCT *, CASE WHEN json_valid(response_body) THEN response_body END AS body
    FROM response_pages
)
SELECT run_id, category_id, page_offset, fetched_at,
       CASE WHEN http_status = 200 AND json_type(body, '$.itemSummaries') = 'ARRAY'
            THEN json_extract(body, '$.itemSummaries[*]') ELSE [] END AS items,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN len(items) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome
FROM checked
