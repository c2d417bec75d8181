WITH lists AS (
    -- DuckDB forgives trailing commas and bare non-finite numbers, which standard JSON does not have.
    SELECT file_id, json_extract(body, '$[*]') AS items
    FROM location_files
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
      AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|NaN|Infinity')
), entries AS (
    SELECT file_id, position,
           if(json_type(item, '$.city') = 'VARCHAR', item ->> '$.city', NULL) AS city,
           if(json_type(item, '$.country') = 'VARCHAR', item ->> '$.country', NULL) AS country,
           TRY_CAST(item ->> '$.latitude' AS DOUBLE) AS latitude,
           TRY_CAST(item ->> '$.longitude' AS DOUBLE) AS longitude,
           if(json_type(item, '$.timezone') = 'VARCHAR', item ->> '$.timezone', NULL) AS timezone
    FROM (SELECT file_id, generate_subscripts(items, 1) AS position, unnest(items) AS item FROM lists)
), accepted_files AS (
    SELECT file_id FROM lists
    EXCEPT
    SELECT file_id FROM entries WHERE city || country || timezone IS NULL OR isfinite(latitude + longitude) IS NOT TRUE
)
SELECT file_id, position, true AS accepted, city, country, latitude, longitude, timezone
FROM entries
SEMI JOIN accepted_files USING (file_id)
UNION ALL
SELECT file_id, 0, false, NULL, NULL, NULL, NULL, NULL
FROM location_files
ANTI JOIN accepted_files USING (file_id)
