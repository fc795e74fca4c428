WITH {{roles}}
SELECT w.casrn, w.dtxsid, w.preferred_name, r.name AS map_name, r.role
FROM (SELECT DISTINCT casrn, dtxsid, preferred_name FROM watchlist) w JOIN roles r ON r.casrn = w.casrn
