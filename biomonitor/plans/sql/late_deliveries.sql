WITH d AS (SELECT DISTINCT * FROM lab_readings),
r AS (SELECT data_file_name, min(loaded_at) AS release FROM d GROUP BY 1)
SELECT d.data_file_name, count(*) AS late_rows, min(loaded_at) AS first_late, max(loaded_at) AS last_late
FROM d JOIN r USING (data_file_name)
WHERE d.loaded_at > r.release + INTERVAL 365 DAY GROUP BY 1
