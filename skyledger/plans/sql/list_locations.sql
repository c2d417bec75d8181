SELECT location_id, city, country, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       timezone, city || ', ' || country AS label,
       row_number() OVER (
           ORDER BY icu_sort_key(city, 'en'), encode(city), icu_sort_key(country, 'en'), encode(country)
       ) AS position
FROM dim_location
