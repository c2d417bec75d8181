-- uses: readings
SELECT location_id, variable, period, level, count(*) AS readings, min(value) AS min_value,
       max(value) AS max_value, sum(value) AS sum_value, avg(value) AS avg_value
FROM (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS level,
           unnest([strftime(date, '%Y-%m'), year(date) || '-Q' || quarter(date), strftime(date, '%Y'), 'all']) AS period
    FROM readings
)
GROUP BY ALL
