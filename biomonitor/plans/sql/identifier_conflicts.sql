WITH chemicals AS (
  SELECT preferred_name AS name, dtxsid, casrn FROM watchlist
  UNION SELECT parent_name, parent_dtxsid, parent_casrn FROM substance_links
  UNION SELECT analyte_name, analyte_dtxsid, analyte_casrn FROM substance_links
  UNION SELECT chemical_name, dtxsid, casrn FROM lab_codebook),
checked AS (
  SELECT DISTINCT casrn, reverse(replace(casrn, '-', '')) AS r FROM chemicals WHERE casrn IS NOT NULL),
invalid AS (
  SELECT casrn FROM checked
  WHERE NOT regexp_full_match(casrn, '[0-9]{2,7}-[0-9]{2}-[0-9]')
     OR list_sum([(i - 1) * TRY_CAST(substr(r, i, 1) AS INT) FOR i IN range(2, length(r) + 1)]) % 10
        <> TRY_CAST(substr(r, 1, 1) AS INT))
SELECT 'name' AS problem, lower(trim(name)) AS id, string_agg(DISTINCT casrn, ';' ORDER BY casrn) AS casrn_list
FROM chemicals WHERE name IS NOT NULL GROUP BY 2 HAVING count(DISTINCT casrn) > 1
UNION ALL
SELECT 'dtxsid', dtxsid, string_agg(DISTINCT casrn, ';' ORDER BY casrn)
FROM chemicals WHERE dtxsid IS NOT NULL GROUP BY 2 HAVING count(DISTINCT casrn) > 1
UNION ALL
SELECT 'invalid', casrn, casrn FROM invalid
