WITH {{readings}},
g AS (SELECT {'f': data_file_name, 'v': variable_name} AS gk, value, comment_code, ok, w FROM rw),
{{median_p95}}, {{stats}}
SELECT gk.f AS data_file_name, gk.v AS variable_name,
       CASE WHEN median_below_lod THEN 'belowLOD'
            WHEN NOT median_below_lod THEN regexp_replace(regexp_replace(printf('%.12f', median), '0+$', ''), '\.$', '') END
         AS median_text,
       CASE WHEN p95_below_lod THEN 'belowLOD'
            WHEN NOT p95_below_lod THEN regexp_replace(regexp_replace(printf('%.12f', p95), '0+$', ''), '\.$', '') END
         AS p95_text
FROM st
