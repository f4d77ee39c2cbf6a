-- uses: saved_pages
SELECT fetched_at::DATE AS fetch_date,
       min(fetched_at) AS first_request, max(fetched_at) AS last_request,
       count(*) AS requests, count(*) FILTER (outcome <> 'ok') AS fruitless_requests,
       sum(len(items))::BIGINT AS total_items, count(*) / 5000 AS quota_share,
       coalesce(fetch_date - lag(fetch_date) OVER (ORDER BY fetch_date) - 1, 0) AS missed_days
FROM saved_pages
GROUP BY fetch_date
