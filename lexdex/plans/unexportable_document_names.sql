WITH files AS (SELECT DISTINCT file_id, path, file_name FROM text_files),
r AS (
  SELECT file_id, path, file_name AS doc,
         CASE WHEN contains(file_name, ';') THEN 'semicolon'
              WHEN contains(file_name, chr(9)) THEN 'tab'
              WHEN contains(file_name, chr(13)) THEN 'cr'
              WHEN contains(file_name, chr(10)) THEN 'lf' END AS reason
  FROM files)
SELECT * FROM r WHERE reason IS NOT NULL
