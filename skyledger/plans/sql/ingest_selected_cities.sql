-- uses: measurements, payload_writes
WITH winners AS (
    SELECT city, country, date, variable, arg_max(value, (payload_id, position)) AS new_value
    FROM payload_writes
    WHERE lower(city) IN ('são velmar', 'new tarwick', 'rokkvavik')
      AND least(start_date, end_date) >= DATE '2024-01-01' AND greatest(start_date, end_date) <= DATE '2025-01-12'
    GROUP BY ALL
)
SELECT city, country, date, variable, new_value AS value, location_id IS NULL AS inserted
FROM winners
LEFT JOIN measurements USING (city, country, date, variable)
