-- uses: payloads
WITH open_days AS (
    SELECT city, country, CAST(day AS DATE) AS date, max(payload_id) AS last_id,
           row_number() OVER (PARTITION BY city, country ORDER BY day) AS day_no
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM payloads)
    GROUP BY city, country, day
    HAVING NOT arg_max(is_valid, payload_id)
)
SELECT city, country, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       max(last_id) AS last_failed_payload_id
FROM open_days
GROUP BY city, country, date - CAST(day_no AS INTEGER)
