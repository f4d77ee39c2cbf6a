-- uses: loaded as listings, daily_changes
SELECT category, snapshot_date, total_listings,
       (SELECT count(raw_id) FROM listings l
        WHERE l.category IS NOT DISTINCT FROM d.category AND l.snapshot_date = d.snapshot_date)
           AS added_listings,
       avg_price, previous_avg_price, pct_change
FROM daily_changes d
