-- The pairs of items in a category that share at least three quarters of their words.
-- uses: titled_items
WITH uses AS (
    SELECT item_id, category, price, len(words) AS size, unnest(words) AS word FROM titled_items
)
SELECT a.item_id, b.item_id AS other_item_id, a.category,
       count(*) / (a.size + b.size - count(*)) AS similarity,
       b.price - a.price AS price_gap
FROM uses a JOIN uses b ON a.category = b.category AND a.word = b.word AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.category, a.size, b.size, a.price, b.price
HAVING similarity >= 0.75
