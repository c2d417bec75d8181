SELECT to_timestamp(floor(epoch(sent_at) / 600) * 600) AS window_start, count(*) AS attempts,
       count(*) FILTER (http_status BETWEEN 200 AND 299) AS succeeded,
       count(*) FILTER (http_status = 429) AS rate_limited, count(*) FILTER (http_status IS NULL) AS no_answer,
       attempts - succeeded - rate_limited - no_answer AS other_errors,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM fetch_attempts)
GROUP BY window_start
