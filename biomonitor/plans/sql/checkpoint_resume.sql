WITH {{media_report}}
SELECT * FROM combined
