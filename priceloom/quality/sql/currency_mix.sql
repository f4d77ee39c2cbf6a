-- uses: cleaned
WITH kept AS (
    SELECT category, nullif(upper(trim(currency, ' ')), '') AS currency, price
    FROM cleaned
    WHERE reason IS NULL
    QUALIFY raw_id = min(raw_id) OVER (PARTITION BY item_id, snapshot_date)
)
SELECT category, currency, count(*) AS total_listings,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS listing_share,
       avg(price) AS avg_price
FROM kept
GROUP BY category, currency
