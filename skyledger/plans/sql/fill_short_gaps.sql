-- uses: readings
WITH days AS (
    SELECT location_id, variable, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM readings
    WHERE category = 'temperature'
    GROUP BY location_id, variable
), framed AS (
    SELECT location_id, variable, date, value,
           max({'date': date, 'value': value}) FILTER (value IS NOT NULL) OVER (series ORDER BY date) AS earlier,
           min({'date': date, 'value': value}) FILTER (value IS NOT NULL) OVER (series ORDER BY date DESC) AS later
    FROM days
    LEFT JOIN readings USING (location_id, variable, date)
    WINDOW series AS (PARTITION BY location_id, variable)
)
SELECT location_id, variable, date,
       CASE WHEN value IS NOT NULL THEN value
            WHEN later.date - earlier.date <= 4
            THEN earlier.value + (later.value - earlier.value) * (date - earlier.date) / (later.date - earlier.date)
       END AS value,
       CASE WHEN value IS NOT NULL THEN 'measured'
            WHEN later.date - earlier.date <= 4 THEN 'interpolated'
            ELSE 'missing' END AS source
FROM framed
