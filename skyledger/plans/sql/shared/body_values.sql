-- The elements of a valid body's usable arrays, each with its day. is_standard marks the standard variables.
-- uses: well_formed_bodies
SELECT body_id, code AS variable, code IN (SELECT code FROM standard_codes) AS is_standard,
       generate_subscripts(days, 1) AS position, unnest(days) AS date, unnest(numbers) AS value
FROM well_formed_bodies
JOIN body_arrays USING (body_id)
WHERE mismatch IS NULL AND all_numbers AND length = len(days)
