-- uses: measurements, city_order
WITH cities AS (
    SELECT variable, unit, city, city_no, min(value) AS low, max(value) AS high, avg(value) AS mean, count(*) AS facts
    FROM measurements
    JOIN city_order USING (city)
    GROUP BY ALL
    HAVING count(value) > 0
)
SELECT variable, unit, min(low) AS min_value, first(city ORDER BY low, city_no) AS min_city,
       max(high) AS max_value, first(city ORDER BY high DESC, city_no) AS max_city,
       sum(mean * facts) / sum(facts) AS mean_value, CAST(sum(facts) AS BIGINT) AS measurements, count(*) AS cities
FROM cities
GROUP BY ALL
