-- Each distinct body that is JSON. DuckDB forgives a trailing comma and bare infinities, so these are tested apart.
SELECT md5(body) AS body_id, CAST(body AS JSON) AS document
FROM (SELECT body FROM weather_payloads UNION SELECT body FROM fetch_attempts)
WHERE json_valid(body)
  AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i:inf)')
