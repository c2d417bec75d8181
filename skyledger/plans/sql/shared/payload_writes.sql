-- Every value that the listed locations' payloads would write.
-- uses: payloads
SELECT city, country, date, variable, value, payload_id, position, start_date, end_date, fetched_at
FROM payloads
JOIN body_values USING (body_id)
SEMI JOIN location_list USING (city, country)
WHERE loads AND is_standard AND value IS NOT NULL
