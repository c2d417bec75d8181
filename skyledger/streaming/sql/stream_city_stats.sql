-- uses: current_readings
SELECT city, variable_code, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       count(*) AS row_count, max(date) AS last_date
FROM current_readings
GROUP BY ALL
