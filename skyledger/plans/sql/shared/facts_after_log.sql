-- The fact table once the measurement log is loaded.
-- uses: log_writes
SELECT location_id, date_id, variable_id, coalesce(log_writes.value, stored.value) AS value, seq
FROM fact_weather_daily AS stored
FULL JOIN log_writes USING (location_id, date_id, variable_id)
