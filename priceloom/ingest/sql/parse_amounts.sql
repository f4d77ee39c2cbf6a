-- uses: cleaned
SELECT raw_id, price, shipping_cost, total_price, price_bucket FROM cleaned
