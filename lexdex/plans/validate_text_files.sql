WITH files AS (SELECT DISTINCT file_id, path, text, size_bytes FROM text_files),
p AS (
  SELECT file_id, path,
         CASE WHEN text IS NULL THEN 'unreadable'
              WHEN text = '' THEN 'empty'
              WHEN size_bytes IS NOT NULL AND size_bytes <> strlen(text) THEN 'size_mismatch' END AS problem
  FROM files)
SELECT file_id, path, problem FROM p WHERE problem IS NOT NULL
