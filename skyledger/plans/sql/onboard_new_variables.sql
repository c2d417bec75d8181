-- uses: payloads
SELECT location_id, date, variable, arg_max(value, (payload_id, position)) AS value
FROM payloads
JOIN dim_location USING (city, country)
JOIN body_values USING (body_id)
JOIN calendar USING (date)
WHERE is_valid AND value IS NOT NULL
  AND variable IN (SELECT code FROM variable_catalog EXCEPT SELECT code FROM dim_variable)
GROUP BY ALL
