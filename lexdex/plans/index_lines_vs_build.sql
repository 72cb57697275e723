WITH files AS (
  SELECT DISTINCT file_id, path, file_name, text FROM shelf_files),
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
stored_lines AS (
  SELECT part_file, line_no, line, strpos(line, chr(9)) AS tab FROM shelf_index_lines),
split AS (
  SELECT part_file, line_no, line, tab > 0 AS tabbed,
         CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) END AS word,
         CASE WHEN tab > 0 THEN substr(line, tab + 1) END AS value
  FROM stored_lines),
pieces AS (
  SELECT DISTINCT part_file, line_no, word, piece
  FROM (SELECT part_file, line_no, word, unnest(string_split(value, ';')) AS piece FROM split WHERE tabbed)
  WHERE piece <> ''),
checked AS (
  SELECT part_file, line_no, word, piece,
         regexp_full_match(piece, '(?s)(.*),([0-9]+),([0-9]+)')
         AND TRY_CAST(regexp_extract(piece, '(?s)^(.*),([0-9]+),([0-9]+)$', 2) AS BIGINT) IS NOT NULL
         AND TRY_CAST(regexp_extract(piece, '(?s)^(.*),([0-9]+),([0-9]+)$', 3) AS BIGINT) IS NOT NULL AS valid
  FROM pieces),
stored AS (
  SELECT DISTINCT word,
         regexp_extract(piece, '(?s)^(.*),([0-9]+),([0-9]+)$', 1) AS doc,
         CAST(regexp_extract(piece, '(?s)^(.*),([0-9]+),([0-9]+)$', 2) AS BIGINT) AS line_no,
         CAST(regexp_extract(piece, '(?s)^(.*),([0-9]+),([0-9]+)$', 3) AS BIGINT) AS pos
  FROM checked WHERE valid),
built AS (
  SELECT DISTINCT word, doc, line_no, pos FROM postings WHERE NOT regexp_matches(doc, '[;\t\r\n]')),
places AS (
  SELECT coalesce(s.word, b.word) AS word, s.word IS NOT NULL AS stored, b.word IS NOT NULL AS built
  FROM stored s FULL JOIN built b ON s.word = b.word AND s.doc = b.doc AND s.line_no = b.line_no AND s.pos = b.pos)
SELECT word, count(*) FILTER (stored) AS n_stored, count(*) FILTER (built) AS n_built,
       count(*) FILTER (NOT stored) AS n_missing, count(*) FILTER (NOT built) AS n_extra
FROM places GROUP BY word HAVING NOT bool_and(stored AND built)
