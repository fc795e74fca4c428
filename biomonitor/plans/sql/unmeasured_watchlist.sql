WITH {{roles}}
SELECT DISTINCT casrn, dtxsid, preferred_name FROM watchlist w
WHERE casrn IS NULL OR NOT EXISTS (SELECT 1 FROM roles r WHERE r.casrn = w.casrn)
