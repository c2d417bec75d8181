-- uses: facts_after_log
SELECT location_id, variable_id, CAST(date_trunc('month', date) AS DATE) AS month, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, count(*) AS row_count, count(seq) > 0 AS touched
FROM facts_after_log
JOIN calendar USING (date_id)
GROUP BY ALL
