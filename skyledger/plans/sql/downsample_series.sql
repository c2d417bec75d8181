-- uses: readings
SELECT location_id, variable, date, value, 100 * i // n AS bucket
FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, variable ORDER BY date) - 1 AS i,
           count(*) OVER (PARTITION BY location_id, variable) AS n
    FROM readings
)
QUALIFY i IN (0, n - 1)
    OR row_number() OVER (PARTITION BY location_id, variable, bucket ORDER BY value, date) = 1
    OR row_number() OVER (PARTITION BY location_id, variable, bucket ORDER BY value DESC, date DESC) = 1
