-- uses: saved_pages
WITH walked AS (
    SELECT *, coalesce(sum(len(items)) OVER earlier, 0) AS before,
           coalesce(bool_and(outcome = 'ok') OVER earlier, true) AND before < 2000 AS reached
    FROM saved_pages JOIN categories USING (category_id)
    WINDOW earlier AS (PARTITION BY run_id, category_id ORDER BY page_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT run_id, category, count(*) AS saved_pages,
       count(*) FILTER (reached AND outcome = 'ok') AS used_pages,
       least(sum(len(items)) FILTER (reached), 2000)::BIGINT AS records,
       min(page_offset) FILTER (reached AND outcome <> 'ok') AS stopped_at_offset,
       min(outcome) FILTER (reached AND outcome <> 'ok') AS stop_reason
FROM walked
GROUP BY run_id, category
