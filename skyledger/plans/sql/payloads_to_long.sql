-- uses: payloads
SELECT payload_id, position, variable, city, country, date, value
FROM payloads
JOIN body_values USING (body_id)
WHERE is_valid AND is_standard
