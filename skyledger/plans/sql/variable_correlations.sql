-- uses: readings
SELECT location_id, a.variable AS variable_a, b.variable AS variable_b, count(*) AS days,
       if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1, corr(a.value, b.value), NULL) AS correlation
FROM readings AS a
JOIN readings AS b USING (location_id, date)
WHERE a.variable < b.variable
GROUP BY ALL
HAVING count(*) >= 3
