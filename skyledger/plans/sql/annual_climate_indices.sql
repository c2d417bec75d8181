-- uses: readings
WITH dry_days AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS run
    FROM readings
    WHERE variable = 'precipitation_sum' AND value < 1
), spells AS (
    SELECT location_id, variable, date, count(*) OVER (PARTITION BY location_id, year(date), run) AS spell
    FROM dry_days
)
SELECT location_id, year(date) AS year,
       CAST(sum(if(value < 0, 1, 0)) FILTER (variable = 'temperature_2m_min') AS INTEGER) AS frost_days,
       CAST(sum(if(value >= 30, 1, 0)) FILTER (variable = 'temperature_2m_max') AS INTEGER) AS hot_days,
       sum(value) FILTER (variable = 'precipitation_sum') AS precipitation_total,
       CAST(sum(if(value >= 1, 1, 0)) FILTER (variable = 'precipitation_sum') AS INTEGER) AS wet_days,
       max(coalesce(spell, 0)) FILTER (variable = 'precipitation_sum') AS longest_dry_spell,
       sum(greatest(18 - value, 0)) FILTER (variable = 'temperature_2m_mean') AS heating_degree_days,
       sum(greatest(value - 18, 0)) FILTER (variable = 'temperature_2m_mean') AS cooling_degree_days
FROM readings
LEFT JOIN spells USING (location_id, variable, date)
GROUP BY ALL
