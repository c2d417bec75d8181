-- uses: readings
SELECT country, variable, dayofweek(date) AS day_of_week, dayname(date) AS day_name,
       dayofweek(date) IN (0, 6) AS is_weekend, count(*) AS readings, avg(value) AS mean_value,
       avg(value) - any_value(week_mean) AS difference
FROM (
    SELECT *, avg(value) OVER (PARTITION BY country, variable) AS week_mean
    FROM readings
    JOIN dim_location USING (location_id)
)
GROUP BY ALL
