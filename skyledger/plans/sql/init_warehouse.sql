-- uses: calendar
WITH sizes(table_name, rows_before, rows_after) AS (
    SELECT 'dim_location', count(*), count(*) FROM dim_location
    UNION ALL
    SELECT 'fact_weather_daily', count(*), count(*) FROM fact_weather_daily
    UNION ALL
    SELECT 'dim_date', 0, count(*) FROM calendar
    UNION ALL
    SELECT 'dim_variable', (SELECT count(*) FROM dim_variable), count(*)
    FROM (SELECT code FROM dim_variable UNION SELECT code FROM variable_catalog)
)
SELECT table_name, rows_before, rows_after AS rows_after_first, rows_after AS rows_after_second
FROM sizes
