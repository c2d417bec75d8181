SELECT city, country, count(*) AS estimated_rows, (SELECT count(*) FROM measurement_log) AS total_rows
FROM measurement_log
GROUP BY city, country
HAVING estimated_rows * 100 >= total_rows * 2
