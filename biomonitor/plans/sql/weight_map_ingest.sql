WITH {{cycles}}
SELECT data_file_name, min(wt_variable) AS wt_variable FROM wpairs
GROUP BY data_file_name HAVING count(*) = 1
