WITH {{roles}}, {{links}}, {{cycles}}, {{requests}}
SELECT casrn, name, analyte_name, analyte_casrn, analyte_is_listed, variable_name, data_file_name,
       cycle_label, units, weight_variable FROM attached
