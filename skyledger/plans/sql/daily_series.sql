-- uses: measurements
SELECT city, first(country ORDER BY date, country) AS country, variable, variable_name, unit,
       list({'date': date, 'value': value} ORDER BY date, value NULLS LAST) AS data
FROM measurements
GROUP BY ALL
