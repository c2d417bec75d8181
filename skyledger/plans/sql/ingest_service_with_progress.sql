-- uses: valid_bodies
WITH successes AS (
    SELECT city, country, record, body_id, coalesce(loadable, false) AS loads
    FROM (
        SELECT *, md5(body) AS body_id, row_number() OVER (PARTITION BY city, country ORDER BY attempt_id) AS record
        FROM (SELECT DISTINCT * FROM fetch_attempts)
        WHERE start_date = DATE '2025-02-02' AND end_date = DATE '2025-02-09'
    )
    LEFT JOIN valid_bodies USING (body_id)
    WHERE http_status BETWEEN 200 AND 299
), entries AS (
    SELECT *, row_number() OVER (ORDER BY entry_no) <= count(*) OVER () // 2 AS in_first_half FROM location_list
), first_run AS (
    SELECT entry_no, city, country, if(in_first_half, least(min(record), 5), 0) AS tries_first,
           arg_min_null(if(loads, body_id, NULL), record) FILTER (in_first_half AND record <= 5) AS first_body
    FROM entries
    LEFT JOIN successes USING (city, country)
    GROUP BY entry_no, city, country, in_first_half
), both_runs AS (
    SELECT entry_no, city, country, tries_first,
           if(first_body IS NULL, least(min(record) FILTER (record > tries_first) - tries_first, 5), 0) AS tries_second,
           coalesce(first_body, arg_min_null(if(loads, body_id, NULL), record)
               FILTER (record - tries_first BETWEEN 1 AND 5)) AS loaded_body,
           CASE WHEN first_body IS NOT NULL THEN 1 WHEN loaded_body IS NOT NULL THEN 2 END AS loaded_in
    FROM first_run
    LEFT JOIN successes USING (city, country)
    GROUP BY entry_no, city, country, tries_first, first_body
), fact_keys AS (
    SELECT city, country, date_id, variable_id, 0 AS run
    FROM fact_weather_daily
    JOIN dim_location USING (location_id)
    UNION ALL
    SELECT city, country, date_id, variable_id, loaded_in
    FROM both_runs
    JOIN body_values ON body_id = loaded_body
    JOIN calendar USING (date)
    JOIN dim_variable ON code = variable
    WHERE is_standard AND value IS NOT NULL
)
SELECT entry_no, city, country, tries_first, tries_second, loaded_in,
       count(first_run) FILTER (first_run < 2) AS facts_at_stop, count(first_run) AS facts_after
FROM both_runs
LEFT JOIN (SELECT city, country, date_id, variable_id, min(run) AS first_run FROM fact_keys GROUP BY ALL)
    USING (city, country)
GROUP BY ALL
