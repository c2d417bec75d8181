-- uses: payloads
WITH compared AS (
    SELECT *, CAST(generate_series(start_date, end_date, INTERVAL 1 DAY) AS DATE[]) AS requested,
           len(list_intersect(requested, days)) AS common
    FROM payloads
    JOIN well_formed_bodies USING (body_id)
    WHERE is_valid
)
SELECT payload_id, city, country, start_date, end_date, len(requested) AS requested_days,
       len(requested) - common AS missing_days, len(list_distinct(days)) - common AS stray_days,
       len(days) - len(list_distinct(days)) AS repeated_days
FROM compared
WHERE list_sort(days) <> requested
