-- uses: readings
WITH signed AS (
    SELECT *, unnest(['high', 'low']) AS kind, unnest([value, -value]) AS height FROM readings
)
SELECT location_id, variable, date, kind, value,
       arg_min(value, (-height, date)) OVER earlier AS previous_value,
       arg_min(date, (-height, date)) OVER earlier AS previous_date,
       height = max(height) OVER (PARTITION BY location_id, variable, kind) AS still_stands
FROM signed
WINDOW earlier AS (
    PARTITION BY location_id, variable, kind ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY height > max(height) OVER earlier
