WITH files AS (
  SELECT DISTINCT change_id AS file_id, path, path AS file_name, CASE WHEN op = 'put' THEN text END AS text FROM file_changes),
docs AS (
  SELECT file_id, path, file_name AS doc, text,
         lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ([.:''^`]*)([^\p{L}.:''^`]|$)', '\1ς\2\3', 'g')) AS ltext
  FROM files WHERE text IS NOT NULL AND text <> ''),
split_docs AS (
  SELECT file_id, doc, path,
         regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS ls,
         regexp_split_to_array(regexp_replace(ltext, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS lls
  FROM docs),
lines AS (
  SELECT file_id, doc, path, generate_subscripts(ls, 1) - 1 AS line_no, unnest(ls) AS line, unnest(lls) AS lline
  FROM split_docs),
split_lines AS (
  SELECT file_id, doc, path, line_no, regexp_extract_all(lline, '[^ \t\n\r!,.?:;''()*"\[\]\-/<>&#]+') AS ws
  FROM lines),
tokens AS (
  SELECT file_id, doc, path, line_no, generate_subscripts(ws, 1) AS pos, unnest(ws) AS word FROM split_lines),
requests AS (SELECT DISTINCT request_id, query, mode, session_id, issued_at FROM search_log),
asked AS (SELECT request_id, query, session_id, issued_at, lower(regexp_replace(replace(query, 'İ', 'i' || chr(775)), '(\p{L})Σ([.:''^`]*)([^\p{L}.:''^`]|$)', '\1ς\2\3', 'g')) AS word FROM requests),
changes AS (SELECT DISTINCT change_id, path, changed_at FROM file_changes),
versions AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY path ORDER BY changed_at, change_id) AS until FROM changes)
SELECT a.request_id, a.word, t.path AS doc, t.line_no, t.pos, v.change_id
FROM asked a JOIN tokens t ON t.word = a.word JOIN versions v ON v.change_id = t.file_id
WHERE v.changed_at <= a.issued_at AND (v.until IS NULL OR a.issued_at < v.until)
