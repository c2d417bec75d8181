-- Every city name with its place in the alphabet: Unicode root collation, then code points.
SELECT city, row_number() OVER (ORDER BY icu_sort_key(city, 'en'), encode(city)) AS city_no
FROM (SELECT DISTINCT city FROM dim_location)
