WITH {{roles}}, {{links}}
SELECT a.parent_name, a.parent_casrn, a.analyte_name, a.analyte_casrn, a.analyte_dtxsid,
       a.parent_in_d, a.analyte_in_d, w.preferred_name AS list_name
FROM audit a LEFT JOIN (SELECT casrn, preferred_name FROM watchlist WHERE casrn IS NOT NULL) w
  ON w.casrn = a.parent_casrn
