-- uses: daily_changes
SELECT * EXCLUDE (total_listings) FROM daily_changes
