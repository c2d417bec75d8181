-- uses: measurements, city_order
SELECT variable, city, unit, avg(value) AS avg_value,
       row_number() OVER (PARTITION BY variable ORDER BY round(avg(value), 9) DESC, city_no) AS position
FROM measurements
JOIN city_order USING (city)
WHERE value IS NOT NULL AND date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
GROUP BY variable, unit, city, city_no
