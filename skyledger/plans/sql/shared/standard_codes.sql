-- The variables that every payload holds, in the order in which they are requested.
SELECT unnest(codes) AS code, generate_subscripts(codes, 1) AS code_no
FROM (
    SELECT ['temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean', 'apparent_temperature_mean',
            'precipitation_sum', 'rain_sum', 'snowfall_sum', 'windspeed_10m_max', 'shortwave_radiation_sum',
            'sunshine_duration'] AS codes
)
