-- uses: answers, valid_bodies
WITH entries AS (
    SELECT entry_no, city, country, body_id, collected, upserted,
           CASE WHEN succeeded IS NOT TRUE THEN 'fetch_failed'
                WHEN loadable IS NULL THEN 'invalid_body'
                WHEN NOT loadable THEN 'load_failed'
                ELSE 'loaded' END AS outcome
    FROM location_list
    LEFT JOIN (
        SELECT * FROM answers WHERE start_date = DATE '2025-02-01' AND end_date = DATE '2025-02-08'
    ) USING (city, country)
    LEFT JOIN valid_bodies ON body_id = md5(body)
), fact_keys AS (
    SELECT city, country, date_id, variable_id
    FROM fact_weather_daily
    JOIN dim_location USING (location_id)
    UNION
    SELECT city, country, date_id, variable_id
    FROM entries
    JOIN body_values USING (body_id)
    JOIN calendar USING (date)
    JOIN dim_variable ON code = variable
    WHERE outcome = 'loaded' AND is_standard AND value IS NOT NULL
)
SELECT entry_no, city, country, outcome, if(outcome = 'loaded', collected, 0) AS collected,
       if(outcome = 'loaded', upserted, 0) AS upserted, count(date_id) AS facts_after
FROM entries
LEFT JOIN fact_keys USING (city, country)
GROUP BY ALL
