-- uses: calendar
WITH counts AS (
    SELECT 'fact_weather_daily' AS table_name, count(*) AS rows_checked,
           count(*) FILTER (location_id NOT IN (SELECT location_id FROM dim_location)) AS "location",
           count(*) FILTER (variable_id NOT IN (SELECT variable_id FROM dim_variable)) AS "variable",
           count(*) FILTER (date_id NOT IN (SELECT date_id FROM calendar)) AS "date",
           count(*) - count(location_id || '' || date_id || variable_id || loaded_at) AS "not_null",
           count(*) - count(DISTINCT (location_id, date_id, variable_id)) AS "unique"
    FROM fact_weather_daily
    UNION ALL
    SELECT 'measurement_log', count(*),
           count(*) FILTER ([city, country] NOT IN (SELECT [city, country] FROM dim_location)),
           count(*) FILTER (variable_code NOT IN (SELECT code FROM dim_variable)),
           count(*) FILTER (date NOT IN (SELECT date FROM calendar)),
           count(*) - count(city || country || seq || batch_id || date || variable_code || fetched_at),
           count(*) - count(DISTINCT (city, country, date, variable_code))
    FROM measurement_log
    UNION ALL
    SELECT 'location_list', count(*), NULL, NULL, NULL,
           count(*) - count(city || country || entry_no || latitude || longitude || timezone),
           count(*) - count(DISTINCT (city, country))
    FROM location_list
)
SELECT table_name, rule, rows_checked, violations
FROM (UNPIVOT counts ON "location", "variable", "date", "not_null", "unique" INTO NAME rule VALUE violations)
