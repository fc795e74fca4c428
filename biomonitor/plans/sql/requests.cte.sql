attached AS (
  SELECT l.casrn, l.name, l.analyte_name, l.analyte_casrn, l.analyte_dtxsid, l.parent_is_listed,
         l.analyte_is_listed, c.variable_name, c.data_file_name, c.cycle_label, c.units, c.start_year,
         c.rank_year, w.wt_variable AS weight_variable
  FROM links l
  JOIN (SELECT casrn, variable_name, data_file_name, cycle_label, units, start_year, rank_year
        FROM cbr WHERE media = 'Urine' AND variable_name IS NOT NULL) c ON c.casrn = l.analyte_casrn
  LEFT JOIN wpairs w ON w.data_file_name = c.data_file_name),
latest_att AS (
  SELECT * FROM attached
  QUALIFY rank() OVER (PARTITION BY analyte_name ORDER BY rank_year DESC NULLS LAST) = 1),
latest_urine AS (
  SELECT DISTINCT casrn, name, analyte_name, analyte_casrn, parent_is_listed, analyte_is_listed,
         variable_name, data_file_name,
         CAST(start_year AS VARCHAR) || '-' || CAST(start_year + 1 AS VARCHAR) AS cycle,
         units, weight_variable
  FROM latest_att),
blood_req AS (
  SELECT DISTINCT b.casrn, b.dtxsid, w.preferred_name AS name, b.chemical_name, b.data_file_name,
         b.variable_name,
         CASE WHEN b.data_file_name = 'ALD_H' THEN 'LBD7ALC'
              ELSE 'LBD' || substr(b.variable_name, 4) || 'LC' END AS flag_variable,
         CASE b.data_file_name WHEN 'ALD_H' THEN 'WTALD2YR' WHEN 'ETHOX_J' THEN 'WTSA2YR'
              ELSE 'WTSVOC2Y' END AS weight_variable,
         b.cycle_label, b.units, b.start_year
  FROM cbr b JOIN (SELECT DISTINCT casrn, dtxsid, preferred_name FROM watchlist) w
    ON w.casrn = b.casrn AND w.dtxsid = b.dtxsid
  WHERE b.media = 'Blood'
  QUALIFY rank() OVER (PARTITION BY b.chemical_name ORDER BY b.rank_year DESC NULLS LAST) = 1)
