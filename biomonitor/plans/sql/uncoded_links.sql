WITH {{roles}}, {{links}}
SELECT DISTINCT l.casrn, l.name, l.analyte_name, l.analyte_casrn,
       CASE WHEN EXISTS (SELECT 1 FROM lab_codebook c WHERE c.media = 'Urine' AND c.casrn = l.analyte_casrn)
            THEN 'no variable' ELSE 'absent' END AS reason
FROM links l
WHERE NOT EXISTS (SELECT 1 FROM lab_codebook c WHERE c.media = 'Urine' AND c.casrn = l.analyte_casrn
                  AND c.variable_name IS NOT NULL)
