WITH {{roles}}, {{links}}
SELECT analyte_casrn, count(DISTINCT casrn) AS chemicals,
       array_to_string(list_sort(list(DISTINCT casrn)), ';') AS casrn_list
FROM links GROUP BY analyte_casrn HAVING count(DISTINCT casrn) >= 2
