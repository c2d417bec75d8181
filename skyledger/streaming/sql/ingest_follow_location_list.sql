-- uses: payloads
WITH admitted AS (
    SELECT *, CASE WHEN epoch(fetched_at) < epoch(DATE '2025-01-08')
                        AND (city, country) IN (SELECT (city, country) FROM dim_location) THEN 1
                   WHEN (city, country) IN (SELECT (city, country) FROM location_list) THEN 2 END AS list_no
    FROM payloads
), winners AS (
    SELECT max(payload_id) AS winner
    FROM admitted
    JOIN body_values USING (body_id)
    WHERE list_no IS NOT NULL AND loads AND is_standard AND value IS NOT NULL
    GROUP BY city, country, date, variable
)
SELECT payload_id, city, country, list_no,
       CASE WHEN list_no IS NULL THEN 'unlisted'
            WHEN error IS NOT NULL THEN 'fetch_error'
            WHEN NOT is_valid THEN 'invalid_body'
            WHEN NOT loads THEN 'load_failed'
            ELSE 'loaded' END AS outcome,
       count(winner) AS facts_won
FROM admitted
LEFT JOIN winners ON winner = payload_id
GROUP BY ALL
