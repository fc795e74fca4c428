WITH {{media_report}}
SELECT * FROM urine
