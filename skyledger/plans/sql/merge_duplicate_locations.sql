WITH survivors AS (
    SELECT location_id AS former_location_id, min(location_id) OVER (
        PARTITION BY trim(lower(strip_accents(city)), ' '), country, latitude, longitude) AS survivor
    FROM dim_location
)
SELECT coalesce(survivor, facts.location_id) AS location_id, date_id, variable_id, value,
       loaded_at, facts.location_id AS former_location_id,
       count(*) OVER same_key AS candidates
FROM fact_weather_daily AS facts
LEFT JOIN survivors ON survivors.former_location_id = facts.location_id
WINDOW same_key AS (PARTITION BY coalesce(survivor, facts.location_id), date_id, variable_id)
QUALIFY row_number() OVER (same_key ORDER BY value IS NULL, facts.loaded_at DESC, facts.location_id) = 1
