WITH writes AS (
    SELECT *, fetched_at <= TIMESTAMPTZ '2025-01-25 00:00:00+00' AS is_early
    FROM measurement_log
    WHERE value IS NOT NULL
)
SELECT city, country, date, variable_code, arg_max(value, seq) FILTER (is_early) AS value_then,
       max(seq) FILTER (is_early) AS seq_then, arg_max(value, seq) AS value_now, value_then <> value_now AS revised
FROM writes
GROUP BY city, country, date, variable_code
HAVING bool_or(is_early)
