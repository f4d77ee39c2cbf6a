WITH RECURSIVE series AS (
    SELECT category, max(snapshot_date) AS last_date, list(mean ORDER BY snapshot_date) AS means
    FROM (SELECT category, snapshot_date, avg(price) AS mean FROM listings GROUP BY ALL)
    GROUP BY category
), smoothing AS (
    SELECT series.*, tenths / 10 AS weight, 1 AS day, means[1] AS level, 0::DOUBLE AS squares
    FROM series, range(1, 10) t(tenths)
    UNION ALL
    SELECT category, last_date, means, weight, day + 1,
           level + weight * (means[day + 1] - level), squares + (means[day + 1] - level) ** 2
    FROM smoothing WHERE day < len(means)
)
SELECT category, last_date, len(means) AS snapshot_days, weight AS smoothing_weight,
       level AS forecast_price, sqrt(squares / nullif(day - 1, 0)) AS typical_error
FROM smoothing
WHERE day = len(means)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY squares, weight) = 1
