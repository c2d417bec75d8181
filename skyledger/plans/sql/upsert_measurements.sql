-- uses: facts_after_log
SELECT location_id, date_id, variable_id, value, seq
FROM facts_after_log
