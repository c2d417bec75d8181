-- Facts with a finite value, a known variable and a calendar day. The location need not be known.
-- uses: calendar
SELECT location_id, code AS variable, category, date, CAST(date_trunc('month', date) AS DATE) AS month, value
FROM fact_weather_daily
JOIN dim_variable USING (variable_id)
JOIN calendar USING (date_id)
WHERE isfinite(value)
