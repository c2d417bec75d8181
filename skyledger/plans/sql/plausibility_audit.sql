-- uses: readings
WITH rules(rule, found_code, bound_code, direction) AS (
    VALUES ('min_above_max', 'temperature_2m_min', 'temperature_2m_max', 1),
           ('mean_above_max', 'temperature_2m_mean', 'temperature_2m_max', 1),
           ('mean_below_min', 'temperature_2m_mean', 'temperature_2m_min', -1),
           ('rain_above_total', 'rain_sum', 'precipitation_sum', 1)
)
SELECT location_id, date, rule, one.value AS found, other.value AS bound
FROM readings AS one
JOIN readings AS other USING (location_id, date)
JOIN rules ON one.variable = found_code AND other.variable = bound_code
WHERE sign(one.value - other.value) = direction
UNION ALL
SELECT location_id, date, 'sunshine_above_day', value, 86400
FROM readings
WHERE variable = 'sunshine_duration' AND value > 86400
UNION ALL
SELECT location_id, date, 'negative_' || variable, value, 0
FROM readings
WHERE category IN ('precipitation', 'wind', 'radiation') AND value < 0
