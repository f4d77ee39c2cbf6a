-- uses: saved_pages
WITH elements AS (
    SELECT category_id, json_extract(unnest(items), '$.shippingOptions[*]') AS choices
    FROM saved_pages
), priced AS (
    SELECT category_id, [
        CASE WHEN regexp_full_match(cost, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             THEN try_cast(cost AS DECIMAL(17, 2)) END
        FOR cost IN [choice ->> '$.shippingCost.value' FOR choice IN choices]
    ] AS costs
    FROM elements
)
SELECT category_id, count(*) AS total_items,
       count(*) FILTER (coalesce(len(costs), 0) = 0) AS no_options,
       count(*) FILTER (len(costs) > 0 AND costs[1] IS NULL) AS first_unknown,
       count(*) FILTER (costs[1] = 0) AS first_free,
       count(*) FILTER (costs[1] <> 0) AS first_paid,
       count(*) FILTER (costs[1] > list_min(costs[2:])) AS cheaper_later
FROM priced
GROUP BY category_id
