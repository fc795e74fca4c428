WITH {{cycles}}
SELECT media, dtxsid, chemical_name, casrn, variable_name, data_file_name, cycle_label, units FROM cbr
QUALIFY rank() OVER (PARTITION BY media, chemical_name ORDER BY rank_year DESC NULLS LAST) = 1
