edges AS (
  SELECT * FROM substance_links
  WHERE parent_casrn IS NOT NULL AND parent_casrn <> '0-00-0'),
ends AS (
  SELECT parent_name AS name, parent_casrn AS casrn, parent_dtxsid AS dtxsid, 1 AS p, 0 AS a FROM edges
  UNION ALL
  SELECT analyte_name, analyte_casrn, analyte_dtxsid, 0, 1 FROM edges),
roles AS (
  SELECT name, casrn, dtxsid,
         CASE WHEN max(p) = 1 AND max(a) = 1 THEN 'Directly measured'
              WHEN max(p) = 1 THEN 'Parent' ELSE 'Metabolite' END AS role
  FROM ends GROUP BY name, casrn, dtxsid),
listed AS (
  SELECT * FROM roles WHERE casrn IN (SELECT casrn FROM watchlist WHERE casrn IS NOT NULL)),
wl_names AS (
  SELECT DISTINCT casrn, preferred_name FROM watchlist WHERE casrn IS NOT NULL),
d_set AS (SELECT DISTINCT casrn FROM listed WHERE role = 'Directly measured'),
p_set AS (SELECT DISTINCT casrn FROM listed WHERE role = 'Parent')
