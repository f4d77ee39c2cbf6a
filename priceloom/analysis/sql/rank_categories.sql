WITH totals AS (
    SELECT category, count(*) AS n, (sum(price) * 100)::HUGEINT AS cents
    FROM listings GROUP BY category
)
SELECT category, ((2 * cents + sign(cents) * n) // (2 * n))::BIGINT * 0.01 AS avg_price,
       1 + (SELECT count(*) FROM totals other WHERE other.cents * t.n > t.cents * other.n)
           AS price_rank
FROM totals t
