lr AS (
  SELECT seqn, data_file_name, variable_name, cycle_label,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, comment_code, loaded_at
  FROM (SELECT DISTINCT * FROM lab_readings)
  QUALIFY rank() OVER (PARTITION BY seqn, data_file_name, variable_name ORDER BY loaded_at DESC) = 1),
lw AS (SELECT DISTINCT seqn, data_file_name, weight_variable, weight FROM lab_weights)
