-- The finite value with the highest seq for each key of the measurement log.
SELECT city, country, date, variable_code, arg_max(value, seq) AS value
FROM measurement_log
WHERE isfinite(value)
GROUP BY ALL
