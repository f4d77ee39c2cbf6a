WITH latest AS (
    SELECT *, (price + coalesce(shipping_cost, 0))::DOUBLE AS delivered
    FROM listings
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY category)
)
SELECT category, item_condition, snapshot_date, count(*) AS total_listings,
       quantile_cont(delivered, 0.25) AS low_price, quantile_cont(delivered, 0.5) AS median_price,
       quantile_cont(delivered, 0.75) AS high_price
FROM latest
GROUP BY category, item_condition, snapshot_date
