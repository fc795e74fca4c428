SELECT variable_name, array_to_string(list_sort(list(DISTINCT units)), ';') AS units_list
FROM lab_codebook WHERE variable_name IS NOT NULL
GROUP BY variable_name HAVING count(DISTINCT units) >= 2
