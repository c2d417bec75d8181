-- uses: readings
SELECT location_id, variable, month(date) AS month_of_year, count(DISTINCT year(date)) AS years,
       count(*) AS readings, avg(value) AS mean_value, stddev_samp(value) AS std_value, median(value) AS median_value
FROM readings
GROUP BY ALL
