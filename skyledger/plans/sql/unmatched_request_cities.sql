SELECT name, count(DISTINCT request_id) AS requests, max(requested_at) AS last_requested_at,
       (
           SELECT min(city)
           FROM dim_location
           WHERE trim(lower(strip_accents(city)), ' ') = trim(strip_accents(name), ' ')
       ) AS suggestion
FROM (SELECT request_id, requested_at, lower(unnest(locations)) AS name FROM dashboard_requests)
WHERE name IS NOT NULL AND name NOT IN (SELECT lower(city) FROM dim_location)
GROUP BY name
