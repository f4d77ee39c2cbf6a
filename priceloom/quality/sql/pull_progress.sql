-- uses: saved_pages
WITH listed AS (
    SELECT *, list_distinct([nullif(item ->> '$.itemId', '') FOR item IN items]) AS ids
    FROM saved_pages
), so_far AS (
    SELECT run_id, category_id, page_offset, len(items) AS item_count,
           (sum(len(items)) OVER pull)::BIGINT AS running_count,
           len(list_distinct(flatten(list(ids) OVER pull))) AS known_ids
    FROM listed
    WINDOW pull AS (PARTITION BY run_id, category_id ORDER BY page_offset)
)
SELECT * EXCLUDE (known_ids),
       known_ids - lag(known_ids, 1, 0) OVER (PARTITION BY run_id, category_id ORDER BY page_offset)
           AS new_items
FROM so_far
