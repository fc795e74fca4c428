WITH {{readings}},
g AS (SELECT {'v': variable_name, 'c': cycle_label, 'f': data_file_name} AS gk, seqn, value, comment_code, ok, w FROM rw),
{{median_p95}}, {{stats}}
SELECT gk.v AS variable_name, gk.c AS cycle_label, gk.f AS data_file_name, median, p95, detection_frequency,
       (SELECT count(DISTINCT seqn) FROM g WHERE g.gk = st.gk AND g.ok AND g.value IS NOT NULL) AS readers
FROM st
