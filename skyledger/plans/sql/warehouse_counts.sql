SELECT (SELECT count(*) FROM dim_location) AS locations,
       (SELECT count(*) FROM dim_variable) AS variables,
       (SELECT count(*) FROM fact_weather_daily) AS measurements
