-- uses: readings, current_readings
WITH records AS (
    SELECT location_id, city, country, variable AS variable_code, min(value) AS low, max(value) AS high,
           count(*) AS stored_readings
    FROM readings
    JOIN dim_location USING (location_id)
    GROUP BY ALL
)
SELECT location_id, date, variable_code AS variable, if(value > high, 'high', 'low') AS kind, value,
       if(value > high, high, low) AS record_value, stored_readings
FROM current_readings
JOIN records USING (city, country, variable_code)
WHERE value NOT BETWEEN low AND high
