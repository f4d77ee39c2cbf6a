-- uses: cleaned
SELECT DISTINCT snapshot_date, load_date, load_date - snapshot_date AS delay_days,
       count(*) OVER (PARTITION BY snapshot_date, load_date) AS raw_rows,
       cume_dist() OVER (PARTITION BY snapshot_date ORDER BY load_date) AS arrived_share
FROM cleaned
WHERE snapshot_date IS NOT NULL
