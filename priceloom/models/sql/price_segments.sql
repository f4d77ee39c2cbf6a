WITH RECURSIVE priced AS (
    SELECT category, price, ln(price) AS log FROM listings WHERE price > 0
), cuts AS (
    SELECT category, 0 AS move, avg(log) AS cut, -1::BIGINT AS budget_rows
    FROM priced GROUP BY category
    UNION ALL
    SELECT c.category, move + 1,
           coalesce((avg(log) FILTER (log <= cut) + avg(log) FILTER (log > cut)) / 2, max(log)),
           count(*) FILTER (log <= cut)
    FROM cuts c JOIN priced p ON p.category IS NOT DISTINCT FROM c.category
    GROUP BY c.category, move, budget_rows
    HAVING count(*) FILTER (log <= cut) <> budget_rows
), settled AS (
    SELECT category, arg_max(cut, move) AS cut FROM cuts GROUP BY category
)
SELECT p.category, if(log <= cut, 'budget', 'premium') AS segment, count(*) AS total_listings,
       min(price) AS min_price, max(price) AS max_price, exp(avg(log)) AS typical_price
FROM priced p JOIN settled s ON p.category IS NOT DISTINCT FROM s.category
GROUP BY ALL
