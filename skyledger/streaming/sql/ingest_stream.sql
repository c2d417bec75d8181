-- uses: measurements, payload_writes
WITH winners AS (
    SELECT city, country, date, variable, arg_max(value, (payload_id, position)) AS new_value,
           max(payload_id) AS payload_id
    FROM payload_writes
    GROUP BY ALL
)
SELECT city, country, date, variable, coalesce(new_value, value) AS value, payload_id
FROM measurements
FULL JOIN winners USING (city, country, date, variable)
