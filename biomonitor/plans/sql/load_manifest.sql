WITH {{roles}}, {{links}}, {{cycles}}, {{requests}}
SELECT media, data_file_name, start_year, count(DISTINCT variable_name) AS variables FROM (
  SELECT 'Urine' AS media, data_file_name, start_year, variable_name FROM latest_att
  UNION ALL SELECT 'Blood', data_file_name, start_year, variable_name FROM blood_req)
GROUP BY media, data_file_name, start_year
