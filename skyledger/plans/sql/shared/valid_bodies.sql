-- The valid bodies, with what loading one would count and whether the warehouse can take it.
-- uses: body_values, calendar
SELECT body_id, count(position) AS collected, count(value) AS upserted,
       count(value) FILTER (date_id IS NULL OR variable_id IS NULL) = 0 AS loadable
FROM well_formed_bodies
LEFT JOIN (SELECT * FROM body_values WHERE is_standard) USING (body_id)
LEFT JOIN calendar USING (date)
LEFT JOIN dim_variable ON code = variable
WHERE mismatch IS NULL
GROUP BY body_id
