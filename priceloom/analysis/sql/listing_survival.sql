WITH lives AS (
    SELECT first(category ORDER BY snapshot_date) AS category,
           max(snapshot_date) - min(snapshot_date) + 1 AS duration_days,
           max(snapshot_date) <= (SELECT max(snapshot_date) - 7 FROM listings) AS has_ended
    FROM listings
    GROUP BY item_id
), steps AS (
    SELECT DISTINCT category, duration_days,
           count(*) OVER (PARTITION BY category ORDER BY duration_days DESC) AS at_risk,
           count(*) FILTER (has_ended) OVER (PARTITION BY category, duration_days) AS ended_items
    FROM lives
)
SELECT *, product(1 - ended_items / at_risk) OVER (PARTITION BY category ORDER BY duration_days)
              AS survival
FROM steps
