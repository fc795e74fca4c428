WITH {{roles}}, {{links}}, {{cycles}}, {{requests}}, {{readings}},
req AS (SELECT DISTINCT data_file_name, variable_name, weight_variable FROM latest_att
        UNION SELECT data_file_name, variable_name, weight_variable FROM blood_req),
g AS (SELECT {'f': data_file_name, 'v': variable_name, 'w': weight_variable} AS gk, value, comment_code, ok, w FROM rw
      WHERE (data_file_name, variable_name, weight_variable) IN (SELECT (data_file_name, variable_name, weight_variable) FROM req)),
{{median_p95}}, {{stats}}
SELECT r.data_file_name, r.variable_name, r.weight_variable, st.median, st.median_below_lod, st.p95,
       st.p95_below_lod, st.detection_frequency
FROM req r LEFT JOIN st ON st.gk = {'f': r.data_file_name, 'v': r.variable_name, 'w': r.weight_variable}
