SELECT d.seqn, d.data_file_name, d.variable_name, d.cycle_label, d.loaded_at,
       CASE WHEN p.seqn IS NULL THEN 'no participant' ELSE 'other cycle' END AS problem
FROM (SELECT DISTINCT * FROM lab_readings) d LEFT JOIN participants p ON p.seqn = d.seqn
WHERE p.seqn IS NULL OR d.cycle_label <> p.cycle_label
