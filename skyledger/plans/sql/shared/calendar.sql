-- The days that the warehouse accepts.
SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_id, CAST(day AS DATE) AS date
FROM generate_series(DATE '2015-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day)
