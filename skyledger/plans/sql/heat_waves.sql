-- uses: readings
WITH maxima AS (
    SELECT * FROM readings WHERE variable = 'temperature_2m_max'
), thresholds AS (
    SELECT location_id, list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS threshold
    FROM maxima
    GROUP BY location_id
), hot_days AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS run
    FROM maxima
    JOIN thresholds USING (location_id)
    WHERE value > threshold
)
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days, threshold,
       max(value) AS peak_value, first(date ORDER BY value DESC, date) AS peak_date
FROM hot_days
GROUP BY location_id, threshold, run
HAVING count(*) >= 3
