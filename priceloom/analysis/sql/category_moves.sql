WITH numbered AS (
    SELECT item_id, category, row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date) AS n
    FROM listings
)
SELECT a.category AS from_category, b.category AS to_category, count(*) AS moves,
       count(c.n) FILTER (c.category IS NOT DISTINCT FROM a.category) AS undone_moves
FROM numbered a
JOIN numbered b ON b.item_id = a.item_id AND b.n = a.n + 1
LEFT JOIN numbered c ON c.item_id = a.item_id AND c.n = a.n + 2
WHERE a.category IS DISTINCT FROM b.category
GROUP BY a.category, b.category
