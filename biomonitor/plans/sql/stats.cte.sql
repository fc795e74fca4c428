tot AS (
  SELECT gk, sum(w) FILTER (WHERE ok AND value IS NOT NULL) AS total,
         coalesce(sum(w) FILTER (WHERE ok AND comment_code IN (0, 1)), 0) AS flagged,
         coalesce(sum(w) FILTER (WHERE ok AND comment_code = 1), 0) AS nondetect
  FROM g GROUP BY gk
  HAVING count(*) FILTER (WHERE ok AND value IS NOT NULL) > 0),
cum AS (
  SELECT gk, value, sum(w) OVER (PARTITION BY gk ORDER BY value
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM g WHERE ok AND value IS NOT NULL),
qs AS (
  SELECT cum.gk, probs.p,
         min(cum.value) FILTER (WHERE cum.c >= CAST(tot.total AS DECIMAL(30,8)) * probs.pd) AS q
  FROM cum JOIN tot ON tot.gk = cum.gk CROSS JOIN probs
  GROUP BY cum.gk, probs.p),
st AS (
  SELECT tot.gk,
         (SELECT q FROM qs WHERE qs.gk = tot.gk AND qs.p = 0.5) AS median,
         CASE WHEN flagged > 0 THEN nondetect >= CAST(flagged AS DECIMAL(30,8)) * 0.5 END AS median_below_lod,
         (SELECT q FROM qs WHERE qs.gk = tot.gk AND qs.p = 0.95) AS p95,
         CASE WHEN flagged > 0 THEN nondetect >= CAST(flagged AS DECIMAL(30,8)) * 0.95 END AS p95_below_lod,
         CASE WHEN flagged > 0 THEN round_even(CAST(flagged - nondetect AS DOUBLE) / CAST(flagged AS DOUBLE), 5) END
           AS detection_frequency
  FROM tot)
