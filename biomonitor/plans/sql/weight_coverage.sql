WITH {{readings}}
SELECT lr.data_file_name, count(*) AS readings, count(*) FILTER (WHERE w.weight = 0) AS zero_weight,
       count(*) FILTER (WHERE w.weight IS NULL) AS null_weight,
       CAST(count(*) FILTER (WHERE w.weight > 0) AS DOUBLE) / count(*) AS usable_share
FROM lr LEFT JOIN lw w ON w.seqn = lr.seqn AND w.data_file_name = lr.data_file_name
GROUP BY lr.data_file_name
