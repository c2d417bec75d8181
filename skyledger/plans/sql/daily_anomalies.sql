-- uses: readings
SELECT location_id, variable, date, value, avg(value) OVER peers AS normal, value - normal AS anomaly,
       if(count(DISTINCT value) OVER peers > 1, anomaly / stddev_samp(value) OVER peers, NULL) AS z_score
FROM readings
WINDOW peers AS (PARTITION BY location_id, variable, month(date))
