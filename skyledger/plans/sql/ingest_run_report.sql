-- uses: payloads
SELECT run_id, count(*) AS locations,
       CAST(sum(if(loads, collected, 0)) AS BIGINT) AS measurements_collected,
       CAST(sum(if(loads, upserted, 0)) AS BIGINT) AS measurements_upserted,
       coalesce(list(city || ', ' || country ORDER BY payload_id) FILTER (NOT loads), []) AS failed_locations,
       if(bool_and(loads), 0, 3) AS exit_code
FROM payloads
GROUP BY run_id
