-- The recorded try that ends each request: its first success, or else its fifth try.
WITH numbered AS (
    SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS succeeded,
           row_number() OVER (PARTITION BY city, country, start_date, end_date ORDER BY attempt_id) AS tries
    FROM (SELECT DISTINCT * FROM fetch_attempts)
)
SELECT *
FROM numbered
WHERE tries = 5 OR (succeeded AND tries < 5)
QUALIFY tries = min(tries) OVER (PARTITION BY city, country, start_date, end_date)
