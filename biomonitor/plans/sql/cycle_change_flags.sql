WITH {{readings}},
g AS (SELECT {'v': variable_name, 'c': cycle_label} AS gk, seqn, value, comment_code, ok, w FROM rw),
{{median_p95}}, {{stats}},
pc AS (
  SELECT gk.v AS variable_name, gk.c AS cycle_label, median, median_below_lod, detection_frequency,
         CASE WHEN regexp_matches(gk.c, '^[0-9]{4}-[0-9]{4}$') THEN CAST(substr(gk.c, 1, 4) AS INTEGER)
              WHEN regexp_matches(gk.c, '^99-[0-9]{2}$') THEN 1999
              WHEN regexp_matches(gk.c, '^[0-9]{2}-[0-9]{2}$') THEN 2000 + CAST(substr(gk.c, 1, 2) AS INTEGER)
         END AS y
  FROM st),
r AS (
  SELECT *, row_number() OVER (PARTITION BY variable_name ORDER BY y DESC, cycle_label DESC) AS n
  FROM pc WHERE y IS NOT NULL),
l AS (SELECT * FROM r WHERE n = 1),
pv AS (SELECT * FROM r WHERE n = 2)
SELECT l.variable_name, pv.cycle_label AS previous_cycle, l.cycle_label AS latest_cycle,
       pv.median AS previous_median, l.median AS latest_median,
       pv.median_below_lod AS previous_median_below_lod, l.median_below_lod AS latest_median_below_lod,
       CASE WHEN pv.median <> 0 THEN (l.median - pv.median) / abs(pv.median) END AS median_change,
       CASE WHEN NOT (coalesce(l.median_below_lod, false) OR coalesce(pv.median_below_lod, false))
            THEN CASE WHEN pv.median <> 0 THEN abs((l.median - pv.median) / abs(pv.median)) > 0.25
                      ELSE l.median <> 0 END
       END AS median_moved,
       pv.detection_frequency AS previous_detection_frequency,
       l.detection_frequency AS latest_detection_frequency,
       round_even(l.detection_frequency - pv.detection_frequency, 5) AS frequency_change,
       abs(round_even(l.detection_frequency - pv.detection_frequency, 5)) > 0.10 AS frequency_moved
FROM l JOIN pv ON pv.variable_name = l.variable_name
