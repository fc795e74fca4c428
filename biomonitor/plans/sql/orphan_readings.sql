SELECT data_file_name, variable_name, count(*) AS readings
FROM (SELECT DISTINCT * FROM lab_readings) d
WHERE NOT EXISTS (SELECT 1 FROM lab_codebook c WHERE c.data_file_name = d.data_file_name
                  AND c.variable_name = d.variable_name)
GROUP BY 1, 2
