WITH priced AS (
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY snapshot_date) AS pull
    FROM listings WHERE price > 0
), links AS (
    SELECT l.category, l.snapshot_date, count(earlier.price) AS matched_items,
           geomean(l.price / earlier.price) AS price_relative
    FROM priced l
    LEFT JOIN priced earlier
           ON earlier.item_id = l.item_id AND earlier.category IS NOT DISTINCT FROM l.category
          AND earlier.pull = l.pull - 1
    GROUP BY l.category, l.snapshot_date
)
SELECT *, 100 * product(coalesce(price_relative, 1))
                OVER (PARTITION BY category ORDER BY snapshot_date) AS price_index
FROM links
