-- uses: monthly_means
SELECT country, variable, month, count(*) AS locations, CAST(sum(days) AS BIGINT) AS readings,
       avg(mean_value) AS country_mean, min(mean_value) AS lowest_mean, max(mean_value) AS highest_mean,
       avg(mean_value) - any_value(overall_mean) AS difference_to_all
FROM (
    SELECT *, avg(mean_value) OVER (PARTITION BY variable, month) AS overall_mean
    FROM monthly_means
    JOIN dim_location USING (location_id)
)
GROUP BY country, variable, month
