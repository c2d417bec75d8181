-- uses: readings
SELECT location_id, variable, date, value, avg(value) OVER last_7 AS mean_7, count(*) OVER last_7 AS days_7,
       avg(value) OVER last_30 AS mean_30, count(*) OVER last_30 AS days_30,
       sum(value) OVER (PARTITION BY location_id, variable, year(date) ORDER BY date) AS year_to_date
FROM readings
WINDOW last_7 AS (PARTITION BY location_id, variable ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY location_id, variable ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
