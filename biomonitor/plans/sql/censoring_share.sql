WITH {{readings}}
SELECT data_file_name, variable_name, count(*) AS flagged, count(*) FILTER (WHERE comment_code = 1) AS nondetects,
       CAST(count(*) FILTER (WHERE comment_code = 1) AS DOUBLE) / count(*) AS share
FROM lr WHERE comment_code IN (0, 1) GROUP BY data_file_name, variable_name
