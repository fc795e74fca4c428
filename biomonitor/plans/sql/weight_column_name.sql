WITH {{cycles}}
SELECT f.media, f.data_file_name, w.wt_variable AS weight_variable
FROM (SELECT DISTINCT media, data_file_name FROM lab_codebook WHERE data_file_name IS NOT NULL AND media = 'Urine') f
LEFT JOIN wpairs w ON w.data_file_name = f.data_file_name
UNION ALL
SELECT media, data_file_name,
       CASE data_file_name WHEN 'ALD_H' THEN 'WTALD2YR' WHEN 'ETHOX_J' THEN 'WTSA2YR' ELSE 'WTSVOC2Y' END
FROM (SELECT DISTINCT media, data_file_name FROM lab_codebook WHERE data_file_name IS NOT NULL AND media = 'Blood')
