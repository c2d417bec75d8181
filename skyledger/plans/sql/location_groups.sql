-- uses: distances
WITH RECURSIVE links AS (
    SELECT * FROM distances WHERE distance_m <= 10000
), reached(origin, location_id) AS (
    SELECT location_id, location_id FROM dim_location
    UNION
    SELECT origin, neighbour_id FROM reached JOIN links USING (location_id)
)
SELECT location_id, min(origin) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.location_id = reached.location_id) AS neighbours
FROM reached
GROUP BY location_id
