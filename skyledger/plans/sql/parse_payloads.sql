-- uses: payloads
WITH arrays AS (
    PIVOT body_arrays
    ON code IN ('temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean', 'apparent_temperature_mean',
                'precipitation_sum', 'rain_sum', 'snowfall_sum', 'windspeed_10m_max', 'shortwave_radiation_sum',
                'sunshine_duration')
    USING any_value(numbers)
    GROUP BY body_id
)
SELECT payload_id, city, country, latitude, longitude, timezone, days, arrays.* EXCLUDE (body_id)
FROM payloads
JOIN well_formed_bodies USING (body_id)
JOIN arrays USING (body_id)
WHERE is_valid
