WITH changes AS (
    SELECT location_id, city, country, stored.latitude AS old_latitude, stored.longitude AS old_longitude,
           stored.timezone AS old_timezone,
           CAST(CAST(listed.latitude AS VARCHAR) AS DECIMAL(8, 5)) AS new_latitude,
           CAST(CAST(listed.longitude AS VARCHAR) AS DECIMAL(8, 5)) AS new_longitude, listed.timezone AS new_timezone
    FROM dim_location AS stored
    JOIN location_list AS listed USING (city, country)
    WHERE entry_no IN (SELECT max(entry_no) FROM location_list GROUP BY city, country)
      AND (old_latitude, old_longitude, old_timezone) <> (new_latitude, new_longitude, new_timezone)
), moves AS (
    -- The distance to the new position as it is listed, and with its two coordinates exchanged.
    SELECT location_id, exchanged,
           CAST(round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(north - old_latitude) / 2) ^ 2
               + cos(radians(north)) * cos(radians(old_latitude)) * sin(radians(east - old_longitude) / 2) ^ 2
           )))) AS INTEGER) AS metres
    FROM (
        SELECT *, unnest([false, true]) AS exchanged, unnest([new_latitude, new_longitude]) AS north,
               unnest([new_longitude, new_latitude]) AS east
        FROM changes
    )
    WHERE greatest(abs(north), abs(old_latitude)) <= 90 AND greatest(abs(east), abs(old_longitude)) <= 180
)
SELECT changes.*, max(metres) FILTER (NOT exchanged) AS moved_m,
       coalesce(bool_and(exchanged) FILTER (metres <= 1000), false) AS looks_swapped
FROM changes
LEFT JOIN moves USING (location_id)
GROUP BY ALL
