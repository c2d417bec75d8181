-- uses: measurements, city_order
SELECT city, variable, variable_name, unit, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value, count(*) AS row_count, row_number() OVER (ORDER BY city_no, variable) AS position
FROM measurements
JOIN city_order USING (city)
GROUP BY city_no, city, variable, variable_name, unit
