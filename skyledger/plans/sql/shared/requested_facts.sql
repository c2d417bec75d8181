-- Each dashboard request with every fact that its city and date filters select.
-- uses: measurements
WITH asked AS (
    SELECT request_id, variables, start_date, end_date, coalesce(aggregation, 'daily') AS resolution, location_id
    FROM dashboard_requests
    JOIN dim_location ON coalesce(len(locations), 0) = 0
        OR list_contains(list_transform(locations, lambda name: lower(name)), lower(city))
)
SELECT request_id, variables, resolution, measurements.*
FROM asked
JOIN measurements USING (location_id)
WHERE date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)
