-- uses: calendar
WITH missing AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS run
    FROM (SELECT * FROM dim_location, calendar WHERE date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31')
    ANTI JOIN (SELECT * FROM fact_weather_daily WHERE value IS NOT NULL) USING (location_id, date_id)
)
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days, city, country
FROM missing
GROUP BY location_id, city, country, run
