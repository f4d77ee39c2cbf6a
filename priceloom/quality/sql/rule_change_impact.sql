-- uses: cleaned
WITH labels AS (
    SELECT price_bucket AS old_bucket,
           CASE WHEN price < 25 THEN 'Low' WHEN price < 150 THEN 'Mid'
                ELSE 'High' END AS new_bucket,
           item_condition AS old_condition,
           CASE WHEN raw_condition ILIKE '%refurb%' THEN 'Refurbished'
                WHEN raw_condition ILIKE '%used%' THEN 'Used'
                ELSE item_condition END AS new_condition
    FROM cleaned
    WHERE reason IS NULL
    QUALIFY raw_id = min(raw_id) OVER (PARTITION BY item_id, snapshot_date)
)
SELECT *, count(*) AS total_listings,
       old_bucket <> new_bucket OR old_condition <> new_condition AS changed
FROM labels
GROUP BY ALL
