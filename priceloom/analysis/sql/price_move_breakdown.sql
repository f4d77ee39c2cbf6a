WITH parts AS (
    SELECT snapshot_date, category, avg(price) AS mean,
           count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS weight
    FROM listings GROUP BY snapshot_date, category
), steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM listings GROUP BY snapshot_date
    QUALIFY previous_date IS NOT NULL
), present AS (
    SELECT DISTINCT steps.*, category
    FROM steps JOIN parts ON parts.snapshot_date IN (steps.snapshot_date, previous_date)
)
SELECT p.snapshot_date, p.category, p.previous_date,
       coalesce(a.weight * (b.mean - a.mean), 0) AS price_effect,
       (coalesce(b.weight, 0) - coalesce(a.weight, 0)) * coalesce(b.mean, a.mean) AS mix_effect
FROM present p
LEFT JOIN parts a ON a.snapshot_date = p.previous_date
                 AND a.category IS NOT DISTINCT FROM p.category
LEFT JOIN parts b ON b.snapshot_date = p.snapshot_date
                 AND b.category IS NOT DISTINCT FROM p.category
