-- uses: saved_pages
WITH elements AS (SELECT fetched_at::DATE AS day, unnest(items) AS item FROM saved_pages),
members AS (SELECT day, item, unnest(json_keys(item)) AS member_name FROM elements)
SELECT member_name, count(*) AS present_items,
       count(*) FILTER ((item ->> member_name) IS NULL) AS null_items,
       min(day) AS first_date, max(day) AS last_date,
       member_name IN ('itemId', 'title', 'price', 'condition', 'shippingOptions', 'itemLocation',
                       'itemCreationDate') AS is_extracted
FROM members
GROUP BY member_name
