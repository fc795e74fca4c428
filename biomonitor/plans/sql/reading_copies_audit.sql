WITH d AS (SELECT DISTINCT * FROM lab_readings),
k AS (SELECT seqn, data_file_name, variable_name, max(loaded_at) AS latest FROM d GROUP BY ALL)
SELECT a.data_file_name, a.rows, a.rows - b.distinct_rows AS copies, b.superseded, b.kept
FROM (SELECT data_file_name, count(*) AS rows FROM lab_readings GROUP BY 1) a
JOIN (SELECT d.data_file_name, count(*) AS distinct_rows,
             count(*) FILTER (WHERE d.loaded_at < k.latest) AS superseded,
             count(DISTINCT (d.seqn, d.variable_name)) AS kept
      FROM d JOIN k USING (seqn, data_file_name, variable_name) GROUP BY 1) b USING (data_file_name)
