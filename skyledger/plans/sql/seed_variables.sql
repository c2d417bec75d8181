SELECT code, variable_id, name, unit, category, description, false AS is_new
FROM dim_variable
UNION ALL
SELECT code, (SELECT coalesce(max(variable_id), 0) FROM dim_variable) + row_number() OVER (ORDER BY entry_no),
       name, unit, category, description, true
FROM variable_catalog
ANTI JOIN dim_variable USING (code)
WHERE entry_no IN (SELECT min(entry_no) FROM variable_catalog GROUP BY code)
