-- uses: requested_facts
SELECT request_id, city, country, variable, variable_name, unit, if(resolution = 'daily', date, month) AS date,
       avg(value) AS value
FROM requested_facts
WHERE resolution IN ('daily', 'monthly') AND (coalesce(len(variables), 0) = 0 OR list_contains(variables, variable))
GROUP BY ALL
