-- Each raw row with its load date and its JSON, which is null if it is not valid.
SELECT *, scraped_at::DATE AS load_date, CASE WHEN json_valid(raw_json) THEN raw_json END AS record
FROM raw_listings
