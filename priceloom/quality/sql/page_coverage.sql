-- uses: saved_pages
WITH plan AS (
    SELECT run_id, category_id, category, page_offset::INT AS page_offset
    FROM (SELECT DISTINCT run_id FROM response_pages), categories,
         range(0, 2000, 200) t(page_offset)
)
SELECT run_id, category, page_offset,
       coalesce(outcome, CASE WHEN EXISTS (
           SELECT 1 FROM saved_pages s SEMI JOIN plan USING (run_id, category_id, page_offset)
           WHERE s.run_id = p.run_id AND s.category_id = p.category_id
             AND s.page_offset < p.page_offset AND s.outcome = 'empty'
       ) THEN 'not_needed' ELSE 'missing' END) AS outcome,
       coalesce(len(items), 0) AS item_count
FROM plan p LEFT JOIN saved_pages USING (run_id, category_id, page_offset)
