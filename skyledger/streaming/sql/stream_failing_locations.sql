-- uses: payloads
WITH fetches AS (
    SELECT *, max(payload_id) FILTER (is_valid) OVER (PARTITION BY city, country) AS last_good_payload_id,
           coalesce(payload_id > last_good_payload_id, true) AS is_recent
    FROM payloads
)
SELECT city, country, last_good_payload_id, arg_max(fetched_at, payload_id) FILTER (is_valid) AS last_good_at,
       count(*) FILTER (is_recent) AS failures_in_a_row,
       arg_min(fetched_at, payload_id) FILTER (is_recent) AS failing_since, failures_in_a_row >= 3 AS alert
FROM fetches
GROUP BY city, country, last_good_payload_id
