{{lab_readings}},
metal AS (
  SELECT seqn, data_file_name, 'URXQCD' AS variable_name, URXQCD AS value, URDQCDLC AS comment_code, WTSA2YR AS weight FROM metal_panel
  UNION ALL SELECT seqn, data_file_name, 'URXQPB', URXQPB, URDQPBLC, WTSA2YR FROM metal_panel
  UNION ALL SELECT seqn, data_file_name, 'URXQHG', URXQHG, URDQHGLC, WTSA2YR FROM metal_panel
  UNION ALL SELECT seqn, data_file_name, 'URXQAS', URXQAS, URDQASLC, WTSA2YR FROM metal_panel
  UNION ALL SELECT seqn, data_file_name, 'URXQTL', URXQTL, URDQTLLC, WTSA2YR FROM metal_panel),
rd AS (
  SELECT lr.seqn, lr.data_file_name, lr.variable_name, lr.cycle_label, lr.value, lr.comment_code,
         w.weight, w.weight_variable
  FROM lr LEFT JOIN lw w ON w.seqn = lr.seqn AND w.data_file_name = lr.data_file_name
  UNION ALL
  SELECT seqn, data_file_name, variable_name,
         CAST(2001 + 2 * (ascii(right(data_file_name, 1)) - ascii('B')) AS VARCHAR) || '-' ||
         CAST(2002 + 2 * (ascii(right(data_file_name, 1)) - ascii('B')) AS VARCHAR),
         CASE WHEN isnan(value) THEN NULL ELSE value END, comment_code, weight, 'WTSA2YR'
  FROM metal WHERE value IS NOT NULL),
rw AS (
  SELECT *, weight > 0 AND NOT isnan(weight) AS ok,
         CAST(CASE WHEN weight > 0 AND NOT isnan(weight) THEN weight END AS DECIMAL(18,8)) AS w
  FROM rd)
