-- uses: measurements, payload_writes
WITH winners AS (
    SELECT city, country, date, variable, arg_max(value, (payload_id, position)) AS final_value,
           arg_max(value, (payload_id, position))
               FILTER (fetched_at < TIMESTAMPTZ '2025-01-08 00:00:00+00') AS early_value
    FROM payload_writes
    GROUP BY ALL
)
SELECT city, country, date, variable, coalesce(early_value, value) AS value_at_stop, final_value AS value
FROM winners
LEFT JOIN measurements USING (city, country, date, variable)
