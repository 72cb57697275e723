WITH files AS (SELECT DISTINCT file_id, path, file_name FROM text_files)
SELECT file_name AS doc, count(DISTINCT path) AS n_files, list_sort(list(DISTINCT path)) AS paths
FROM files GROUP BY file_name HAVING count(DISTINCT path) >= 2
