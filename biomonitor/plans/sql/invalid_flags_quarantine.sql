SELECT seqn, data_file_name, variable_name, value, comment_code, loaded_at, source_path,
       CASE WHEN comment_code NOT IN (0, 1) AND isnan(value) THEN 'both'
            WHEN comment_code NOT IN (0, 1) THEN 'bad code' ELSE 'nan value' END AS reason
FROM (SELECT DISTINCT * FROM lab_readings)
WHERE (comment_code IS NOT NULL AND comment_code NOT IN (0, 1)) OR coalesce(isnan(value), false)
