audit AS (
  SELECT e.*,
         CASE WHEN e.parent_casrn IN (SELECT casrn FROM d_set) THEN 1 ELSE 0 END AS parent_in_d,
         CASE WHEN e.analyte_casrn IN (SELECT casrn FROM d_set) THEN 1 ELSE 0 END AS analyte_in_d
  FROM edges e
  WHERE e.parent_casrn IN (SELECT casrn FROM d_set) OR e.analyte_casrn IN (SELECT casrn FROM d_set)),
l_met AS (
  SELECT DISTINCT r.casrn, w.preferred_name AS name, r.name AS analyte_name,
         r.casrn AS analyte_casrn, r.dtxsid AS analyte_dtxsid
  FROM listed r JOIN wl_names w ON w.casrn = r.casrn WHERE r.role = 'Metabolite'),
l_dir AS (
  SELECT DISTINCT a.parent_casrn AS casrn, w.preferred_name AS name,
         CASE WHEN parent_in_d = 1 AND analyte_in_d = 1 THEN a.parent_name ELSE a.analyte_name END AS analyte_name,
         CASE WHEN parent_in_d = 1 AND analyte_in_d = 1 THEN a.parent_casrn ELSE a.analyte_casrn END AS analyte_casrn,
         CASE WHEN parent_in_d = 1 AND analyte_in_d = 1 THEN a.parent_dtxsid ELSE a.analyte_dtxsid END AS analyte_dtxsid
  FROM audit a JOIN wl_names w ON w.casrn = a.parent_casrn),
l_par AS (
  SELECT DISTINCT e.parent_casrn AS casrn, w.preferred_name AS name, e.analyte_name,
         e.analyte_casrn, e.analyte_dtxsid
  FROM edges e JOIN wl_names w ON w.casrn = e.parent_casrn
  WHERE e.parent_casrn IN (SELECT casrn FROM p_set)),
links AS (
  SELECT u.*, 1 AS parent_is_listed,
         CASE WHEN u.analyte_casrn IN (SELECT casrn FROM wl_names) THEN 1 ELSE 0 END AS analyte_is_listed
  FROM (SELECT * FROM l_met UNION SELECT * FROM l_dir UNION SELECT * FROM l_par) u)
