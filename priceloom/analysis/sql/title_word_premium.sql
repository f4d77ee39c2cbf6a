-- uses: titled_items
WITH uses AS (
    SELECT category, price, avg(price) OVER (PARTITION BY category) AS usual, unnest(words) AS word
    FROM titled_items
)
SELECT category, word, count(*) AS total_items, avg(price) AS avg_price,
       avg(price) / nullif(any_value(usual), 0) AS price_ratio
FROM uses
GROUP BY category, word
HAVING count(*) >= 5
