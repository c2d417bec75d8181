-- uses: payloads
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day,
       CASE WHEN error IS NOT NULL THEN 'fetch_error' WHEN is_valid THEN 'valid' ELSE 'invalid' END AS verdict,
       count(*) AS payloads, count(DISTINCT (city, country)) AS locations,
       CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
FROM payloads
GROUP BY ALL
