-- uses: standard_codes
SELECT entry_no, city, country, latitude, longitude, timezone, '2020-01-01' AS start_date, '2024-12-31' AS end_date,
       (SELECT string_agg(code, ',' ORDER BY code_no) FROM standard_codes) AS daily
FROM location_list
