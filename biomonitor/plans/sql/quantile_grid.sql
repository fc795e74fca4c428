WITH {{readings}},
g AS (SELECT {'f': data_file_name, 'v': variable_name} AS gk, value, comment_code, ok, w FROM rw),
probs AS (SELECT x AS p, CAST(x AS DECIMAL(6,5)) AS pd
          FROM (VALUES (0.1), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7), (0.8), (0.9), (0.95), (0.99)) t(x)),
{{stats}}
SELECT gk.f AS data_file_name, gk.v AS variable_name, CAST(p AS DOUBLE) AS p, q AS value FROM qs
