WITH {{roles}}, {{links}}, {{cycles}}, {{requests}}
SELECT DISTINCT analyte_name, analyte_casrn, data_file_name, variable_name,
       CASE WHEN data_file_name = 'ALD_H' THEN 'LBD7ALC'
            WHEN variable_name = 'URXPHIP' THEN 'URDPHPLC'
            WHEN variable_name = 'URXTRP2' THEN 'URDTP2LC'
            ELSE 'URD' || substr(variable_name, 4) || 'LC' END AS flag_variable,
       weight_variable, cycle_label, units
FROM latest_att
