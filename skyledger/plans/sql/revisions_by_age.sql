WITH writes AS (
    SELECT *, lag(value) OVER (PARTITION BY city, country, date, variable_code ORDER BY seq) AS previous,
           nullif(abs(value - previous), 0) AS change
    FROM (SELECT DISTINCT * FROM measurement_log WHERE isfinite(value))
)
SELECT variable_code, least(greatest(CAST(timezone('UTC', fetched_at) AS DATE) - date, -1), 31) AS age_days,
       count(*) AS writes, count(*) - count(previous) AS first_values, count(change) AS changes,
       avg(change) AS mean_abs_change, max(change) AS max_abs_change
FROM writes
GROUP BY ALL
