-- uses: measurements
SELECT city, country, date, variable, variable_name, unit, category, latitude, longitude, timezone,
       year(date) AS year, quarter(date) AS quarter, dayofweek(date) IN (0, 6) AS is_weekend, value, loaded_at
FROM measurements
