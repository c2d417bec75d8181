-- The great-circle distance in whole metres between every two locations that are on the globe.
WITH places AS (
    SELECT location_id, radians(latitude) AS north, radians(longitude) AS east
    FROM dim_location
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT a.location_id, b.location_id AS neighbour_id,
       CAST(round(2 * 6371000 * asin(least(1, sqrt(
           sin((a.north - b.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2
       )))) AS INTEGER) AS distance_m
FROM places AS a
JOIN places AS b ON a.location_id <> b.location_id
