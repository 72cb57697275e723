WITH cl AS (
  SELECT part_file, line_no, line, strpos(line, chr(9)) AS tab FROM count_lines WHERE trim(line) <> ''),
ce AS (
  SELECT part_file, line_no, CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) ELSE line END AS word,
         CASE WHEN tab > 0 THEN trim(substr(line, tab + 1)) END AS c
  FROM cl),
entries AS (
  SELECT part_file, line_no, word, CASE WHEN c IS NULL OR c = '' THEN -1 ELSE CAST(c AS BIGINT) END AS freq FROM ce),
ranked_entries AS (SELECT row_number() OVER (ORDER BY freq DESC, word) AS rank, word, freq FROM entries),
expected AS (SELECT rank, word, freq FROM ranked_entries WHERE rank <= (SELECT count(*) FROM entries) * 1 // 100),
stops AS (
  SELECT part_file, line_no, split_part(line, chr(9), 2) AS word, CAST(split_part(line, chr(9), 1) AS BIGINT) AS freq
  FROM stop_lines)
SELECT part_file, line_no, word, freq FROM stops
