WITH days AS (
    SELECT category, snapshot_date, list(price) AS prices,
           lag(snapshot_date) OVER calendar AS previous_date,
           lag(list(price)) OVER calendar AS earlier
    FROM listings
    GROUP BY category, snapshot_date
    WINDOW calendar AS (PARTITION BY category ORDER BY snapshot_date)
)
SELECT category, snapshot_date, previous_date,
       len(prices) AS total_listings, len(earlier) AS previous_listings,
       list_max([
           abs(len([p FOR p IN prices IF p <= amount]) / len(prices)
               - len([p FOR p IN earlier IF p <= amount]) / len(earlier))
           FOR amount IN list_distinct(prices || earlier)
       ]) AS distance
FROM days
WHERE previous_date IS NOT NULL
