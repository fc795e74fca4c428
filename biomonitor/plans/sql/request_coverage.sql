WITH {{roles}}, {{links}}, {{cycles}}, {{requests}}, {{readings}},
req AS (SELECT DISTINCT data_file_name, variable_name, weight_variable FROM latest_att
        UNION SELECT data_file_name, variable_name, weight_variable FROM blood_req),
per AS (
  SELECT data_file_name, variable_name, weight_variable,
         count(DISTINCT seqn) FILTER (WHERE ok AND value IS NOT NULL) AS participants,
         count(*) FILTER (WHERE ok AND comment_code IN (0, 1)) AS flagged_readings,
         CAST(sum(w) FILTER (WHERE ok AND value IS NOT NULL) AS DOUBLE) AS usable_weight
  FROM rw GROUP BY ALL)
SELECT r.data_file_name, r.variable_name, r.weight_variable,
       coalesce(p.participants, 0) AS participants, coalesce(p.flagged_readings, 0) AS flagged_readings,
       coalesce(p.usable_weight, 0.0) AS usable_weight
FROM req r LEFT JOIN per p ON p.data_file_name = r.data_file_name AND p.variable_name = r.variable_name
  AND p.weight_variable = r.weight_variable
