WITH {{roles}}, {{links}}, {{cycles}}, {{requests}}, {{readings}},
req AS (SELECT DISTINCT data_file_name, variable_name, weight_variable FROM latest_urine
        UNION SELECT data_file_name, variable_name, weight_variable FROM blood_req),
g AS (SELECT {'f': data_file_name, 'v': variable_name, 'w': weight_variable} AS gk, value, comment_code, ok, w FROM rw
      WHERE (data_file_name, variable_name, weight_variable) IN (SELECT (data_file_name, variable_name, weight_variable) FROM req)),
{{median_p95}}, {{stats}},
urine AS (
  SELECT u.casrn, u.name, u.analyte_name, u.analyte_casrn, u.analyte_is_listed, u.cycle AS most_recent_cycle,
         'Urine' AS media, u.data_file_name, u.variable_name, u.weight_variable, st.median, st.median_below_lod,
         st.p95, st.p95_below_lod, st.detection_frequency, u.units
  FROM latest_urine u
  LEFT JOIN st ON st.gk = {'f': u.data_file_name, 'v': u.variable_name, 'w': u.weight_variable}),
blood AS (
  SELECT b.casrn, b.name, b.name AS analyte_name, b.casrn AS analyte_casrn, 1 AS analyte_is_listed,
         CAST(b.start_year AS VARCHAR) || '-' || CAST(b.start_year + 1 AS VARCHAR) AS most_recent_cycle,
         'Blood' AS media, b.data_file_name, b.variable_name, b.weight_variable, st.median, st.median_below_lod,
         st.p95, st.p95_below_lod, st.detection_frequency, b.units
  FROM blood_req b
  LEFT JOIN st ON st.gk = {'f': b.data_file_name, 'v': b.variable_name, 'w': b.weight_variable}),
combined AS (SELECT * FROM urine UNION ALL SELECT * FROM blood),
hz AS (SELECT DISTINCT casrn, mammary_tumor_evidence, edc, genotoxicity,
              CASE WHEN isnan(u95_intake_mg_kg_d) THEN NULL ELSE u95_intake_mg_kg_d END AS u95
       FROM hazard_profiles),
report AS (
  SELECT c.casrn, c.name, hz.mammary_tumor_evidence AS tumor_evidence, hz.edc, hz.genotoxicity,
         hz.u95 AS u95_intake, c.analyte_name, c.analyte_casrn, c.analyte_is_listed, c.most_recent_cycle, c.media,
         c.detection_frequency,
         CASE WHEN c.median_below_lod THEN 'belowLOD'
              WHEN NOT c.median_below_lod THEN regexp_replace(regexp_replace(printf('%.12f', c.median), '0+$', ''), '\.$', '') END
           AS median,
         CASE WHEN c.p95_below_lod THEN 'belowLOD'
              WHEN NOT c.p95_below_lod THEN regexp_replace(regexp_replace(printf('%.12f', c.p95), '0+$', ''), '\.$', '') END
           AS percentile_95th,
         c.units
  FROM combined c LEFT JOIN hz ON hz.casrn = c.casrn)
SELECT casrn, max(detection_frequency) AS max_detection,
       CAST(dense_rank() OVER (ORDER BY max(detection_frequency) DESC) AS INTEGER) AS rank,
       count(DISTINCT analyte_casrn) AS analytes
FROM combined WHERE detection_frequency IS NOT NULL GROUP BY casrn
