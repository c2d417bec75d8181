-- uses: readings
WITH means AS (
    SELECT location_id, variable,
           count(*) FILTER (year(date) < 2024) AS base_days, count(*) FILTER (year(date) = 2024) AS current_days,
           avg(value) FILTER (year(date) < 2024) AS base_mean, avg(value) FILTER (year(date) = 2024) AS current_mean
    FROM readings
    WHERE year(date) BETWEEN 2020 AND 2024
    GROUP BY ALL
)
SELECT *, current_mean - base_mean AS difference,
       if(base_days > 0, rank() OVER (PARTITION BY variable ORDER BY round(base_mean, 9) DESC NULLS LAST), NULL)
           AS base_rank,
       if(current_days > 0, rank() OVER (PARTITION BY variable ORDER BY round(current_mean, 9) DESC NULLS LAST), NULL)
           AS current_rank
FROM means
