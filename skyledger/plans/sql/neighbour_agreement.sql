-- uses: distances, readings
WITH nearest AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY distance_m, neighbour_id) AS position
    FROM distances
    WHERE distance_m <= 50000
    QUALIFY position <= 3
), differences AS (
    SELECT nearest.location_id, neighbour_id, own.value - theirs.value AS difference
    FROM nearest
    JOIN readings AS own ON own.location_id = nearest.location_id
    JOIN readings AS theirs ON theirs.location_id = neighbour_id AND theirs.date = own.date
    WHERE own.variable = 'temperature_2m_mean' AND theirs.variable = 'temperature_2m_mean'
)
SELECT location_id, position, neighbour_id, distance_m, count(difference) AS common_days,
       avg(difference) AS mean_difference, avg(abs(difference)) AS mean_abs_difference
FROM nearest
LEFT JOIN differences USING (location_id, neighbour_id)
GROUP BY ALL
