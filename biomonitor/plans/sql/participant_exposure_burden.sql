WITH {{media_report}},
hits AS (
  SELECT rd.seqn, c.casrn, rd.comment_code = 0 AS found, coalesce(rd.value > c.p95, false) AS above
  FROM rd JOIN combined c ON c.data_file_name = rd.data_file_name AND c.variable_name = rd.variable_name
  WHERE rd.comment_code IN (0, 1))
SELECT seqn, count(DISTINCT casrn) AS measured, count(DISTINCT casrn) FILTER (WHERE found) AS detected,
       count(DISTINCT casrn) FILTER (WHERE found AND above) AS high
FROM hits GROUP BY seqn
