-- uses: measurements, city_order
WITH points AS (
    SELECT city, country, variable, variable_name, unit, month, avg(value) AS value
    FROM measurements
    WHERE variable = 'temperature_2m_mean' AND date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
      AND lower(city) IN ('são velmar', 'new tarwick', 'kiyozume', 'rökkvavik')
    GROUP BY ALL
)
SELECT dense_rank() OVER (ORDER BY city_no) AS series_no,
       row_number() OVER (PARTITION BY city ORDER BY month, value NULLS LAST) AS point_no,
       city, first(country) OVER (PARTITION BY city ORDER BY month, country) AS country,
       variable, variable_name, unit, month AS date, value
FROM points
JOIN city_order USING (city)
