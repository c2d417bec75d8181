-- uses: measurements, standard_codes
PIVOT (SELECT * FROM measurements WHERE variable IN (SELECT code FROM standard_codes))
ON variable IN ('temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean', 'apparent_temperature_mean',
                'precipitation_sum', 'rain_sum', 'snowfall_sum', 'windspeed_10m_max', 'shortwave_radiation_sum',
                'sunshine_duration')
USING max(value)
GROUP BY location_id, date, city, country
