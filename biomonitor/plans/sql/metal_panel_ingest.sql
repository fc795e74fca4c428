WITH {{readings}}
SELECT seqn, data_file_name, variable_name, value, comment_code, weight FROM metal WHERE value IS NOT NULL
