WITH {{cycles}}
SELECT DISTINCT media, cycle_label, start_year,
       coalesce(start_year <= CASE media WHEN 'Urine' THEN 2015 WHEN 'Blood' THEN 2017 END, false) AS usable,
       CAST(start_year AS VARCHAR) || '-' || CAST(start_year + 1 AS VARCHAR) AS label4
FROM cb
