-- uses: records
WITH members AS (
    SELECT load_date, field_name, record ->> field_name AS text
    FROM records, unnest([
        'item_id', 'listing_title', 'category', 'price', 'currency', 'shipping_cost', 'condition',
        'seller_location', 'item_creation_date', 'snapshot_date', 'scraped_at'
    ]) t(field_name)
)
SELECT load_date, field_name, count(*) AS raw_rows, count(*) - count(text) AS null_rows,
       count(*) FILTER (text = '') AS empty_rows, count(DISTINCT text) AS distinct_values,
       max(length(text)) AS max_length
FROM members
GROUP BY load_date, field_name
