WITH days AS (SELECT category, snapshot_date, count(*) AS n FROM listings GROUP BY ALL)
SELECT d.category, d.snapshot_date, d.n AS total_listings, avg(earlier.n) AS usual_listings,
       coalesce(d.n < avg(earlier.n) / 2, false) AS is_thin
FROM days d
LEFT JOIN days earlier ON earlier.category IS NOT DISTINCT FROM d.category
                      AND d.snapshot_date - earlier.snapshot_date BETWEEN 1 AND 14
GROUP BY d.category, d.snapshot_date, d.n
