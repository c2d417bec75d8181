-- uses: readings
WITH known AS (
    SELECT *, date - lag(date) OVER (PARTITION BY location_id, variable ORDER BY date) - 1 AS gap
    FROM readings
    SEMI JOIN dim_location USING (location_id)
)
SELECT location_id, variable, count(date) AS readings, min(date) AS first_date, max(date) AS last_date,
       max(date) - min(date) + 1 - count(date) AS missing_days,
       if(count(date) > 0, coalesce(max(gap), 0), NULL) AS longest_gap,
       (SELECT max(date) FROM known) - max(date) AS days_behind
FROM (SELECT location_id, code AS variable FROM dim_location, dim_variable)
LEFT JOIN known USING (location_id, variable)
GROUP BY location_id, variable
