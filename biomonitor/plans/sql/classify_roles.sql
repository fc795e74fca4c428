WITH {{roles}}
SELECT name, casrn, dtxsid, role FROM roles
