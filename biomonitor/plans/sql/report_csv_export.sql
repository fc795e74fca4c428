WITH {{media_report}}
SELECT * FROM report ORDER BY casrn NULLS LAST
