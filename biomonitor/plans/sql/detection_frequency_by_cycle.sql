WITH {{readings}}
SELECT variable_name, cycle_label,
       round_even(CAST(coalesce(sum(w) FILTER (WHERE comment_code = 0), 0) AS DOUBLE) / CAST(sum(w) AS DOUBLE), 5)
         AS detection_frequency,
       CAST(sum(w) AS DOUBLE) AS flagged_weight
FROM rw WHERE ok AND comment_code IN (0, 1)
GROUP BY variable_name, cycle_label
