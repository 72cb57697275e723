WITH files AS (
  SELECT DISTINCT file_id, path, file_name, text, size_bytes FROM text_files),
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
held AS (SELECT DISTINCT file_id, line_no, word FROM tokens),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT file_id, line_no FROM held)),
counts AS (SELECT word, count(*) AS c FROM held GROUP BY word),
pairs AS (
  SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_both
  FROM held a JOIN held b ON a.file_id = b.file_id AND a.line_no = b.line_no AND a.word < b.word
  GROUP BY ALL HAVING count(*) >= 2),
measured AS (
  SELECT word_a, word_b, n_both, a.c AS n_a, b.c AS n_b, n
  FROM pairs JOIN counts a ON a.word = word_a JOIN counts b ON b.word = word_b, n),
parts AS (
  SELECT *, unnest([n_both, n_a - n_both, n_b - n_both, n - n_a - n_b + n_both]) AS found,
         unnest([n_a * n_b / n, n_a * (n - n_b) / n, (n - n_a) * n_b / n, (n - n_a) * (n - n_b) / n]) AS expected
  FROM measured WHERE n_both > n_a * n_b / n)
SELECT word_a, word_b, n_both, n_a, n_b, 2 * sum(CASE WHEN found > 0 THEN found * ln(found / expected) ELSE 0 END) AS score
FROM parts GROUP BY ALL HAVING score >= 10.83
