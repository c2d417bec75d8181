-- uses: log_writes
SELECT location_id, date, variable, if(stored.loaded_at IS NULL, 'insert', 'update') AS change,
       stored.value AS old_value, log_writes.value AS new_value, seq
FROM log_writes
LEFT JOIN fact_weather_daily AS stored USING (location_id, date_id, variable_id)
WHERE stored.value IS DISTINCT FROM log_writes.value
