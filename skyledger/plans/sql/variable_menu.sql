SELECT code, name, unit, category, description,
       row_number() OVER (ORDER BY category, code) AS position,
       dense_rank() OVER (ORDER BY category) AS group_no,
       row_number() OVER (PARTITION BY category ORDER BY code) AS position_in_group,
       CASE category WHEN 'temperature' THEN 'Temperatura' WHEN 'precipitation' THEN 'Precipitação'
                     WHEN 'wind' THEN 'Vento' WHEN 'radiation' THEN 'Radiação' ELSE category END AS group_label,
       name || ' (' || unit || ')' AS option_label, code = 'temperature_2m_mean' AS is_default
FROM dim_variable
