SELECT cycle_label, count(seqn) AS participants,
       count(*) FILTER (WHERE seqn NOT IN (SELECT seqn FROM lab_readings)
                          AND seqn NOT IN (SELECT seqn FROM metal_panel)) AS without_results
FROM participants GROUP BY cycle_label
