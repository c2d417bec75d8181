-- uses: calendar
SELECT batch_id,
       min(CASE WHEN location_id IS NULL THEN 'unknown location: ' || city || ', ' || country
                WHEN variable_id IS NULL THEN 'unknown variable: ' || variable_code
                ELSE 'day outside the calendar: ' || date END) AS reason
FROM measurement_log
LEFT JOIN dim_location USING (city, country)
LEFT JOIN dim_variable ON code = variable_code
LEFT JOIN calendar USING (date)
WHERE value IS NOT NULL AND (location_id IS NULL OR variable_id IS NULL OR date_id IS NULL)
GROUP BY batch_id
