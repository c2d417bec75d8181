-- The star join: facts with a known location, variable and day, null values included.
-- uses: calendar
SELECT location_id, city, country, latitude, longitude, timezone, code AS variable, name AS variable_name,
       unit, category, date, CAST(date_trunc('month', date) AS DATE) AS month, value, loaded_at
FROM fact_weather_daily
JOIN dim_location USING (location_id)
JOIN dim_variable USING (variable_id)
JOIN calendar USING (date_id)
