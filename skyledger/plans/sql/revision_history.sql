WITH writes AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER in_order AS starts_version
    FROM (SELECT DISTINCT * FROM measurement_log WHERE value IS NOT NULL)
    WINDOW in_order AS (PARTITION BY city, country, date, variable_code ORDER BY seq)
), numbered AS (
    SELECT *, count(*) FILTER (starts_version) OVER in_order AS version
    FROM writes
    WINDOW in_order AS (PARTITION BY city, country, date, variable_code ORDER BY seq)
)
SELECT city, country, date, variable_code, version, arg_min(value, seq) AS value, min(seq) AS first_seq,
       arg_min(fetched_at, seq) AS valid_from,
       lead(valid_from) OVER (PARTITION BY city, country, date, variable_code ORDER BY version) AS valid_to,
       count(*) AS writes
FROM numbered
GROUP BY city, country, date, variable_code, version
