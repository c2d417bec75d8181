-- Each array in a body's daily object. all_numbers tells whether it holds only numbers, quoted or not, and nulls.
-- uses: documents
SELECT body_id, key AS code, len(items) AS length, texts,
       list_transform(texts, lambda text: TRY_CAST(text AS DOUBLE)) AS numbers,
       len(list_filter(items, lambda item:
           json_type(item) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
           AND NOT regexp_full_match(item, '"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"'))) = 0 AS all_numbers
FROM (
    SELECT body_id, key, json_extract(value, '$[*]') AS items, json_extract_string(value, '$[*]') AS texts
    FROM documents, json_each(document, '$.daily')
    WHERE type = 'ARRAY'
)
