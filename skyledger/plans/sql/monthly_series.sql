-- uses: measurements
SELECT city, country, variable, variable_name, unit, month AS date, avg(value) AS value
FROM measurements
GROUP BY ALL
