WITH fl AS (SELECT DISTINCT file_path, byte_offset, line FROM file_lines),
numbered AS (
  SELECT file_path, byte_offset, line, row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS line_no
  FROM fl),
split_lines AS (
  SELECT file_path, line_no, regexp_extract_all(lower(regexp_replace(replace(line, 'İ', 'i' || chr(775)), '(\p{L})Σ([.:''^`]*)([^\p{L}.:''^`]|$)', '\1ς\2\3', 'g')), '[^ \t\n\r!,.?:;''()*"\[\]\-/<>&#]+') AS ws FROM numbered),
tokens AS (
  SELECT file_path AS doc, line_no, generate_subscripts(ws, 1) AS pos, unnest(ws) AS word FROM split_lines),
word_counts AS (SELECT word, count(*) AS freq, count(DISTINCT doc) AS n_files FROM tokens GROUP BY word),
ranked AS (SELECT row_number() OVER (ORDER BY freq DESC, word) AS rank, word, freq FROM word_counts),
stop_words AS (SELECT word FROM ranked WHERE rank <= (SELECT count(*) FROM word_counts) * 1 // 100),
postings AS (SELECT word, doc, line_no, pos FROM tokens WHERE word NOT IN (SELECT word FROM stop_words))
SELECT word, freq, n_files FROM word_counts
