WITH {{readings}}
SELECT lr.seqn, lr.data_file_name, lr.variable_name, lr.value, lr.comment_code, p.gender, p.age_years,
       p.cycle_label AS participant_cycle
FROM lr LEFT JOIN participants p ON p.seqn = lr.seqn
