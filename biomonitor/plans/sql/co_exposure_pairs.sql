WITH {{media_report}},
tested AS (
  SELECT rd.seqn, c.analyte_casrn AS analyte, max(CASE WHEN rd.comment_code = 0 THEN 1 ELSE 0 END) AS found
  FROM rd JOIN combined c ON c.data_file_name = rd.data_file_name AND c.variable_name = rd.variable_name
  WHERE rd.comment_code IN (0, 1) GROUP BY rd.seqn, c.analyte_casrn),
pairs AS (
  SELECT a.analyte AS analyte_a, b.analyte AS analyte_b, count(*) AS participants, sum(a.found) AS with_a,
         sum(b.found) AS with_b, sum(a.found * b.found) AS with_both
  FROM tested a JOIN tested b ON a.seqn = b.seqn AND a.analyte < b.analyte
  GROUP BY a.analyte, b.analyte)
SELECT analyte_a, analyte_b, participants, CAST(with_a AS BIGINT) AS with_a, CAST(with_b AS BIGINT) AS with_b,
       CAST(with_both AS BIGINT) AS with_both,
       CASE WHEN with_a * with_b > 0 THEN CAST(with_both AS DOUBLE) * participants / (with_a * with_b) END AS lift
FROM pairs
