WITH sorted AS (
    SELECT category, list(price ORDER BY price) AS prices FROM listings GROUP BY category
)
SELECT category, prices[1] AS min_price, prices[-1] AS max_price,
       max_price - min_price AS price_spread, len(prices) AS total_listing
FROM sorted
WHERE len(prices) > 100
