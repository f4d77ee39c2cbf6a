WITH sorted AS (
    SELECT category, list(price ORDER BY price) AS prices FROM listings GROUP BY category
),
quartiles AS (
    SELECT category, prices[(len(prices) + 3) // 4] AS lower_quartile,
           prices[(3 * len(prices) + 3) // 4] AS upper_quartile
    FROM sorted
)
SELECT item_id, snapshot_date, l.category, price, lower_quartile, upper_quartile,
       CASE WHEN price > 10 * upper_quartile THEN 'high'
            WHEN 10 * price < lower_quartile THEN 'low' END AS side
FROM listings l JOIN quartiles q ON l.category IS NOT DISTINCT FROM q.category
WHERE side IS NOT NULL
