-- uses: requested_facts
SELECT request_id, city, variable, variable_name, unit, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value, count(*) AS row_count
FROM requested_facts
WHERE coalesce(len(variables), 0) = 0 OR list_contains(variables, variable)
GROUP BY ALL
