cb AS (
  SELECT DISTINCT media, dtxsid, chemical_name, casrn, variable_name, data_file_name, cycle_label, units,
         CASE WHEN regexp_matches(cycle_label, '^[0-9]{4}-[0-9]{4}$') THEN CAST(substr(cycle_label, 1, 4) AS INTEGER)
              WHEN regexp_matches(cycle_label, '^99-[0-9]{2}$') THEN 1999
              WHEN regexp_matches(cycle_label, '^[0-9]{2}-[0-9]{2}$') THEN 2000 + CAST(substr(cycle_label, 1, 2) AS INTEGER)
         END AS start_year
  FROM lab_codebook),
cbr AS (
  SELECT *, CASE WHEN start_year IS NOT NULL
                  AND start_year <= CASE media WHEN 'Urine' THEN 2015 WHEN 'Blood' THEN 2017 END
                 THEN start_year END AS rank_year
  FROM cb),
wpairs AS (
  SELECT DISTINCT regexp_replace(upper(file), '\.XPT$', '') AS data_file_name, wt_variable FROM weight_map)
