WITH {{readings}},
g AS (
  SELECT {'f': rw.data_file_name, 'v': rw.variable_name,
          'g': coalesce(CAST(p.gender AS VARCHAR), 'unknown'),
          'a': CASE WHEN p.age_years IS NULL THEN 'unknown' WHEN p.age_years <= 5 THEN '0-5'
                    WHEN p.age_years <= 11 THEN '6-11' WHEN p.age_years <= 19 THEN '12-19'
                    WHEN p.age_years <= 39 THEN '20-39' WHEN p.age_years <= 59 THEN '40-59' ELSE '60+' END} AS gk,
         rw.value, rw.comment_code, rw.ok, rw.w
  FROM rw LEFT JOIN participants p ON p.seqn = rw.seqn),
{{median_p95}}, {{stats}}
SELECT gk.f AS data_file_name, gk.v AS variable_name, gk.g AS gender, gk.a AS age_band, median,
       detection_frequency FROM st
