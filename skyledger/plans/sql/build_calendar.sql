-- uses: calendar
SELECT date_id, date, year(date) AS year, quarter(date) AS quarter, month(date) AS month,
       monthname(date) AS month_name, day(date) AS day, dayofweek(date) AS day_of_week,
       dayname(date) AS day_name, dayofweek(date) IN (0, 6) AS is_weekend, count(location_id) AS fact_rows
FROM calendar
LEFT JOIN fact_weather_daily USING (date_id)
GROUP BY date_id, date
