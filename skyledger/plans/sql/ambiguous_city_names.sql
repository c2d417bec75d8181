SELECT location_id, city, country, trim(lower(strip_accents(city)), ' ') AS folded_name,
       count(*) OVER (PARTITION BY folded_name) AS same_folded,
       count(*) OVER (PARTITION BY lower(city)) AS same_lower,
       count(*) OVER (PARTITION BY city) AS same_exact, coalesce(facts, 0) AS fact_rows
FROM dim_location
LEFT JOIN (SELECT location_id, count(*) AS facts FROM fact_weather_daily GROUP BY ALL) USING (location_id)
QUALIFY same_folded > 1
