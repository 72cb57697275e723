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
word_counts AS (SELECT word, count(*) AS freq FROM tokens GROUP BY word),
ranked AS (SELECT row_number() OVER (ORDER BY freq DESC, word) AS rank, word, freq FROM word_counts),
vocab AS (SELECT count(*) AS v, sum(freq) AS n FROM word_counts),
stop_words AS (SELECT word, freq, rank FROM ranked WHERE rank <= (SELECT v * 1 // 100 FROM vocab)),
postings AS (SELECT word, file_id, doc, line_no, pos FROM tokens WHERE word NOT IN (SELECT word FROM stop_words)),
requests AS (SELECT DISTINCT request_id, query, mode, session_id, issued_at FROM search_log),
asked AS (SELECT request_id, query, session_id, issued_at, lower(regexp_replace(replace(query, 'İ', 'i' || chr(775)), '(\p{L})Σ([.:''^`]*)([^\p{L}.:''^`]|$)', '\1ς\2\3', 'g')) AS word FROM requests),
wanted AS (SELECT word, count(*) AS n_requests FROM asked WHERE word <> '' GROUP BY word),
places AS (
  SELECT word, file_id, line_no, list_sort(list(pos)) AS positions, any_value(n_requests) AS n_requests
  FROM postings JOIN wanted USING (word) GROUP BY word, file_id, line_no)
SELECT word, file_id, doc, line_no, line, positions, n_requests FROM places JOIN lines USING (file_id, line_no)
