-- The well-formed bodies. mismatch describes the first array that is not as long as the days, if any.
-- uses: documents, body_arrays, standard_codes
WITH days AS (
    SELECT body_id, list_transform(texts, lambda text: TRY_CAST(text AS DATE)) AS days
    FROM body_arrays
    WHERE code = 'time' AND length = len(list_filter(texts, lambda text:
        regexp_full_match(text, '\d{4}-\d\d-\d\d') AND TRY_CAST(text AS DATE) >= DATE '0001-01-01'))
), headers AS (
    SELECT body_id, document ->> 'timezone' AS timezone,
           TRY_CAST(document ->> 'latitude' AS DOUBLE) AS latitude,
           TRY_CAST(document ->> 'longitude' AS DOUBLE) AS longitude
    FROM documents
    WHERE json_type(document, '$.timezone') = 'VARCHAR'
)
SELECT body_id, latitude, longitude, timezone, days,
       arg_min({'code': code, 'length': length}, code_no) FILTER (length <> len(days)) AS mismatch
FROM headers
JOIN days USING (body_id)
JOIN body_arrays USING (body_id)
JOIN standard_codes USING (code)
WHERE all_numbers AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
HAVING count(*) = 10
