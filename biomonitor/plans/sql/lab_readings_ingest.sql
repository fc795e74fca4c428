WITH {{readings}}
SELECT lr.seqn, lr.data_file_name, lr.variable_name,
       CAST(substr(lr.cycle_label, 1, 4) AS INTEGER) AS start_year, lr.value,
       CASE lr.comment_code WHEN 1 THEN true WHEN 0 THEN false END AS nondetect, w.weight, lr.loaded_at
FROM lr LEFT JOIN lw w ON w.seqn = lr.seqn AND w.data_file_name = lr.data_file_name
