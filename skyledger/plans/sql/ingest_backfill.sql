-- uses: measurements, payload_writes
WITH winners AS (
    SELECT city, country, date, variable, arg_max(value, (payload_id, position)) AS new_value
    FROM payload_writes
    WHERE least(start_date, end_date) >= DATE '2020-01-01' AND greatest(start_date, end_date) <= DATE '2025-01-12'
    GROUP BY ALL
)
SELECT city, country, date, variable, coalesce(new_value, value) AS value, new_value IS NOT NULL AS written
FROM measurements
FULL JOIN winners USING (city, country, date, variable)
