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
postings AS (SELECT word, doc, path, line_no, pos FROM tokens WHERE word NOT IN (SELECT word FROM stop_words)),
requests AS (SELECT DISTINCT request_id, query, mode, session_id, issued_at FROM search_log),
asked AS (SELECT request_id, query, session_id, issued_at, lower(regexp_replace(replace(query, 'İ', 'i' || chr(775)), '(\p{L})Σ([.:''^`]*)([^\p{L}.:''^`]|$)', '\1ς\2\3', 'g')) AS word FROM requests),
mw AS (
  SELECT request_id, CASE WHEN lower(trim(mode)) = 'all' THEN 'all' ELSE 'any' END AS mode_used,
         list_distinct(coalesce(regexp_extract_all(lower(regexp_replace(replace(query, 'İ', 'i' || chr(775)), '(\p{L})Σ([.:''^`]*)([^\p{L}.:''^`]|$)', '\1ς\2\3', 'g')), '[^ \t\n\r!,.?:;''()*"\[\]\-/<>&#]+'), [])) AS words
  FROM requests),
terms AS (SELECT request_id, mode_used, len(words) AS n_words, unnest(words) AS word FROM mw),
hits AS (
  SELECT t.request_id, t.mode_used, t.n_words, p.word, p.doc, p.line_no, p.pos
  FROM terms t JOIN postings p ON p.word = t.word),
complete AS (
  SELECT request_id, doc FROM hits WHERE mode_used = 'all'
  GROUP BY request_id, doc, n_words HAVING count(DISTINCT word) = n_words),
mw_hits AS (
  SELECT request_id, mode_used, word, doc, line_no, pos FROM hits WHERE mode_used = 'any'
  UNION ALL
  SELECT h.request_id, h.mode_used, h.word, h.doc, h.line_no, h.pos
  FROM hits h JOIN complete c ON c.request_id = h.request_id AND c.doc = h.doc
  WHERE h.mode_used = 'all')
SELECT m.request_id, m.mode_used, len(m.words) AS n_words, count(h.request_id) AS n_results,
       count(DISTINCT h.doc) AS n_docs, count(h.request_id) > 0 AS found
FROM mw m LEFT JOIN mw_hits h ON h.request_id = m.request_id
GROUP BY m.request_id, m.mode_used, len(m.words)
