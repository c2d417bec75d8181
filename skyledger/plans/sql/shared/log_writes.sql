-- The last write of each fact in the measurement log, outside the batches that are rejected.
-- uses: calendar
WITH keyed AS (
    SELECT seq, batch_id, location_id, date_id, variable_id, date, variable_code AS variable, value
    FROM measurement_log
    LEFT JOIN dim_location USING (city, country)
    LEFT JOIN dim_variable ON code = variable_code
    LEFT JOIN calendar USING (date)
    WHERE value IS NOT NULL
)
SELECT *
FROM keyed
WHERE batch_id NOT IN (
    SELECT batch_id FROM keyed WHERE location_id IS NULL OR date_id IS NULL OR variable_id IS NULL
)
QUALIFY row_number() OVER (PARTITION BY location_id, date_id, variable_id ORDER BY seq DESC) = 1
