-- uses: requested_facts, city_order
WITH cities AS (
    SELECT request_id, city, city_no, min(value) AS low, max(value) AS high, avg(value) AS mean, count(*) AS facts,
           count(DISTINCT (country, if(resolution = 'daily', date, month))) AS points
    FROM requested_facts
    JOIN city_order USING (city)
    WHERE variable = variables[1]
    GROUP BY ALL
)
SELECT request_id, coalesce(name, variables[1]) AS variable_name, coalesce(unit, '') AS unit,
       count(city) AS series_count, CAST(coalesce(sum(points), 0) AS BIGINT) AS point_count,
       CAST(coalesce(sum(facts), 0) AS BIGINT) AS measurements,
       min(low) AS min_value, first(city ORDER BY low, city_no) FILTER (mean IS NOT NULL) AS min_city,
       max(high) AS max_value, first(city ORDER BY high DESC, city_no) FILTER (mean IS NOT NULL) AS max_city,
       sum(mean * facts) / sum(facts) FILTER (mean IS NOT NULL) AS mean_value
FROM dashboard_requests
LEFT JOIN dim_variable ON code = variables[1]
LEFT JOIN cities USING (request_id)
WHERE len(locations) > 0 AND variables[1] IS NOT NULL AND coalesce(aggregation, 'daily') IN ('daily', 'monthly')
GROUP BY ALL
