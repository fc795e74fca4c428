WITH {{readings}},
used AS (SELECT data_file_name, variable_name, value, w FROM rw WHERE ok AND value IS NOT NULL),
running AS (
  SELECT *, sum(w) OVER (PARTITION BY data_file_name, variable_name ORDER BY value
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM used),
sizes AS (
  SELECT data_file_name, variable_name, sum(w) AS total, min(value) AS lowest, max(value) AS highest,
         pow(sum(CAST(w AS DOUBLE)), 2) / sum(pow(CAST(w AS DOUBLE), 2)) AS effective_n
  FROM used GROUP BY ALL),
aims AS (
  SELECT *, 1.96 * sqrt(CAST(p AS DOUBLE) * (1 - CAST(p AS DOUBLE)) / effective_n) AS e
  FROM sizes CROSS JOIN (VALUES (0.5), (0.95)) t(p))
SELECT a.data_file_name, a.variable_name, CAST(p AS DOUBLE) AS p,
       min(value) FILTER (WHERE c >= total * p) AS value,
       CASE WHEN p - e <= 0 THEN any_value(lowest)
            ELSE min(value) FILTER (WHERE c >= CAST(total AS DOUBLE) * (p - e)) END AS lower,
       CASE WHEN p + e >= 1 THEN any_value(highest)
            ELSE min(value) FILTER (WHERE c >= CAST(total AS DOUBLE) * (p + e)) END AS upper,
       any_value(effective_n) AS effective_n
FROM aims a JOIN running r ON r.data_file_name = a.data_file_name AND r.variable_name = a.variable_name
GROUP BY a.data_file_name, a.variable_name, p, e
