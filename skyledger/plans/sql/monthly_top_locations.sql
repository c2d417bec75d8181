-- uses: monthly_means
SELECT variable, month, side,
       row_number() OVER (
           PARTITION BY variable, month, side ORDER BY direction * round(mean_value, 9), location_id
       ) AS position,
       location_id, city, country, mean_value, days
FROM (SELECT *, unnest(['highest', 'lowest']) AS side, unnest([-1, 1]) AS direction FROM monthly_means)
JOIN dim_location USING (location_id)
QUALIFY position <= 10
