-- uses: titled_items, similar_items
WITH RECURSIVE links AS MATERIALIZED (
    SELECT item_id, other_item_id FROM similar_items
    UNION ALL
    SELECT other_item_id, item_id FROM similar_items
), reach AS (
    SELECT item_id, item_id AS reached FROM titled_items
    UNION
    SELECT reach.item_id, other_item_id FROM reach JOIN links ON links.item_id = reached
)
SELECT reach.item_id, own.price, min(reached) AS group_item_id, count(*) AS group_size,
       min(member.price) AS min_price, max(member.price) AS max_price
FROM reach
JOIN titled_items own ON own.item_id = reach.item_id
JOIN titled_items member ON member.item_id = reached
GROUP BY reach.item_id, own.price
