-- uses: answers
SELECT city, country, start_date, end_date, coalesce(answers.tries, 5) AS tries,
       CAST(2 ^ coalesce(answers.tries, 5) - 2 AS INTEGER) AS wait_seconds, http_status AS last_status,
       answers.succeeded IS TRUE AS succeeded, if(answers.succeeded, body, NULL) AS body,
       if(answers.succeeded, NULL, 'gave up after 5 tries: ' || coalesce('HTTP status ' || http_status, 'no answer'))
           AS error
FROM (SELECT DISTINCT city, country, start_date, end_date FROM fetch_attempts)
LEFT JOIN answers USING (city, country, start_date, end_date)
