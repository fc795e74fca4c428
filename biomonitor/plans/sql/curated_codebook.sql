WITH fixes(media, chemical_name, casrn) AS (
  VALUES ('Urine', 'Enterolactone', '78473-71-9'), ('Urine', 'Triasulfuron', '82097-50-5')),
file_fixes(media, wrong, "right") AS (VALUES ('Urine', 'l26PP_B', 'L26PP_B')),
additions AS (
  SELECT 'Blood' AS media, 'DTXSID0020600' AS dtxsid, 'Ethylene oxide' AS chemical_name, '75-21-8' AS casrn,
         'LBXEOA' AS variable_name, 'ETHOX_J' AS data_file_name, '2017-2018' AS cycle_label, 'pmol/g_Hb' AS units),
fixed AS (
  SELECT c.media, c.dtxsid, c.chemical_name, coalesce(f.casrn, c.casrn) AS casrn, c.variable_name,
         coalesce(ff."right", c.data_file_name) AS data_file_name, c.cycle_label, c.units
  FROM lab_codebook c
  LEFT JOIN fixes f ON f.media = c.media AND f.chemical_name = c.chemical_name
  LEFT JOIN file_fixes ff ON ff.media = c.media AND ff.wrong = c.data_file_name
  UNION
  SELECT * FROM additions)
SELECT media, casrn, dtxsid, chemical_name, variable_name, data_file_name, cycle_label,
       CASE WHEN regexp_matches(cycle_label, '^[0-9]{4}-[0-9]{4}$') THEN CAST(substr(cycle_label, 1, 4) AS INTEGER)
            WHEN regexp_matches(cycle_label, '^99-[0-9]{2}$') THEN 1999
            WHEN regexp_matches(cycle_label, '^[0-9]{2}-[0-9]{2}$') THEN 2000 + CAST(substr(cycle_label, 1, 2) AS INTEGER)
       END AS start_year,
       units
FROM (SELECT DISTINCT * FROM fixed)
