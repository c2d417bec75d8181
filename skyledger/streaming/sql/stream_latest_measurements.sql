SELECT city, country, date, variable_code, value, seq, fetched_at
FROM measurement_log
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, country, date, variable_code ORDER BY seq DESC) = 1
