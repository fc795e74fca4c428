WITH {{readings}},
g AS (SELECT {'f': data_file_name, 'v': variable_name} AS gk, value, comment_code, ok, w FROM rw),
{{median_p95}}, {{stats}}
SELECT gk.f AS data_file_name, gk.v AS variable_name, detection_frequency FROM st
