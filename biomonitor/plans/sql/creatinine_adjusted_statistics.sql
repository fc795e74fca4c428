WITH {{readings}},
creatinine AS (SELECT seqn, avg(value) AS level FROM rw WHERE variable_name = 'URXUCRT' AND value > 0 GROUP BY seqn),
g AS (
  SELECT data_file_name, variable_name, rw.value / c.level AS ratio, w
  FROM rw LEFT JOIN creatinine c ON c.seqn = rw.seqn
  WHERE variable_name LIKE 'URX%' AND variable_name <> 'URXUCRT' AND ok AND value IS NOT NULL),
running AS (
  SELECT *, sum(w) OVER (PARTITION BY data_file_name, variable_name ORDER BY ratio
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         sum(w) OVER (PARTITION BY data_file_name, variable_name) AS total
  FROM g WHERE ratio IS NOT NULL),
q AS (
  SELECT data_file_name, variable_name, min(ratio) FILTER (WHERE c >= total * 0.5) AS median,
         min(ratio) FILTER (WHERE c >= total * 0.95) AS p95
  FROM running GROUP BY ALL)
SELECT g.data_file_name, g.variable_name, any_value(q.median) AS median, any_value(q.p95) AS p95,
       count(ratio) AS usable, count(*) - count(ratio) AS no_creatinine
FROM g LEFT JOIN q ON q.data_file_name = g.data_file_name AND q.variable_name = g.variable_name
GROUP BY g.data_file_name, g.variable_name
