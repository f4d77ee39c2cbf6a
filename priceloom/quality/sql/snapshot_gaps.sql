WITH calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS snapshot_date
    FROM listings
), missing AS (
    SELECT category, snapshot_date,
           snapshot_date - (row_number() OVER (PARTITION BY category ORDER BY snapshot_date))::INT
               AS stretch
    FROM (FROM categories, calendar) ANTI JOIN listings USING (category, snapshot_date)
)
SELECT category, min(snapshot_date) AS gap_start, max(snapshot_date) AS gap_end,
       count(*) AS gap_days
FROM missing
GROUP BY category, stretch
