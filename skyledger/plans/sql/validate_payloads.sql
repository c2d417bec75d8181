-- uses: payloads
SELECT payload_id, city, country,
       CASE WHEN error IS NOT NULL THEN 'fetch_error'
            WHEN days IS NULL THEN 'malformed'
            WHEN mismatch IS NOT NULL THEN 'length_mismatch'
            ELSE 'valid' END AS verdict,
       mismatch.code AS bad_variable, mismatch.length AS found_length,
       if(mismatch IS NULL, NULL, len(days)) AS expected_length
FROM payloads
LEFT JOIN well_formed_bodies ON well_formed_bodies.body_id = payloads.body_id AND error IS NULL
