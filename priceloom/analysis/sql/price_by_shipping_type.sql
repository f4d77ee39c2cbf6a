WITH totals AS (
    SELECT if(shipping_cost = 0, 'Free Shipping', 'Paid Shipping') AS shipping_type,
           count(*) AS n, (sum(price) * 100)::HUGEINT AS cents
    FROM listings GROUP BY ALL
)
SELECT shipping_type, ((2 * cents + sign(cents) * n) // (2 * n))::BIGINT * 0.01 AS avg_price,
       n AS total_listing
FROM totals
