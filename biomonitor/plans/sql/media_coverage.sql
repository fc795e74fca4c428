WITH {{roles}}, {{links}}, {{cycles}}, {{requests}}
SELECT w.casrn, w.casrn IN (SELECT casrn FROM latest_urine) AS urine,
       w.casrn IN (SELECT casrn FROM blood_req) AS blood,
       CASE WHEN w.casrn IN (SELECT casrn FROM latest_urine) AND w.casrn IN (SELECT casrn FROM blood_req) THEN 'both'
            WHEN w.casrn IN (SELECT casrn FROM latest_urine) THEN 'urine'
            WHEN w.casrn IN (SELECT casrn FROM blood_req) THEN 'blood' ELSE 'neither' END AS coverage
FROM (SELECT DISTINCT casrn FROM watchlist WHERE casrn IS NOT NULL) w
