-- uses: readings
SELECT location_id, variable, month, count(*) AS days, avg(value) AS mean_value
FROM readings
GROUP BY ALL
