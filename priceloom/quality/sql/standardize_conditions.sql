-- uses: cleaned
SELECT raw_condition, item_condition,
       coalesce(raw_condition <> '' AND NOT regexp_matches(lower(raw_condition), 'new|refurb|used'),
                false) AS passed_through,
       count(*) AS raw_rows
FROM cleaned
GROUP BY raw_condition, item_condition
