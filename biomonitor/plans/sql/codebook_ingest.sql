WITH {{cycles}}
SELECT media, casrn, dtxsid, chemical_name, variable_name, data_file_name, cycle_label, start_year, units FROM cb
