WITH {{roles}}, {{links}}
SELECT role, count(DISTINCT casrn) AS chemicals, CAST(NULL AS BIGINT) AS analytes FROM listed GROUP BY role
UNION ALL
SELECT 'All links', count(DISTINCT casrn), count(DISTINCT analyte_casrn) FROM links
