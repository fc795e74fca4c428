SELECT DISTINCT data_file_name, variable_name, media,
       CASE WHEN data_file_name = 'ALD_H' THEN 'LBD7ALC'
            WHEN variable_name = 'URXPHIP' THEN 'URDPHPLC'
            WHEN variable_name = 'URXTRP2' THEN 'URDTP2LC'
            ELSE CASE media WHEN 'Urine' THEN 'URD' WHEN 'Blood' THEN 'LBD' END
                 || substr(variable_name, 4) || 'LC' END AS flag_variable
FROM lab_codebook WHERE variable_name IS NOT NULL
