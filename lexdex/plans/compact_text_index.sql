WITH lines AS (
  SELECT part_file, line_no, line, strpos(line, chr(9)) AS tab FROM index_lines),
split AS (
  SELECT part_file, line_no, line, tab > 0 AS tabbed,
         CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) END AS word,
         CASE WHEN tab > 0 THEN substr(line, tab + 1) END AS value
  FROM lines),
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
postings AS (
  SELECT DISTINCT word,
         regexp_extract(piece, '(?s)^(.*),([0-9]+),([0-9]+)$', 1) AS doc,
         CAST(regexp_extract(piece, '(?s)^(.*),([0-9]+),([0-9]+)$', 2) AS BIGINT) AS line_no,
         CAST(regexp_extract(piece, '(?s)^(.*),([0-9]+),([0-9]+)$', 3) AS BIGINT) AS pos
  FROM checked WHERE valid),
rejects AS (
  SELECT part_file, line_no, 'no_tab' AS kind, CAST(NULL AS VARCHAR) AS word, line AS entry FROM split WHERE NOT tabbed
  UNION ALL
  SELECT s.part_file, s.line_no, 'no_entries', s.word, s.value FROM split s
  WHERE s.tabbed AND NOT EXISTS (SELECT 1 FROM pieces p WHERE p.part_file = s.part_file AND p.line_no = s.line_no)
  UNION ALL
  SELECT part_file, line_no, 'bad_entry', word, piece FROM checked WHERE NOT valid)
SELECT word, string_agg(doc || ',' || line_no || ',' || pos || ';', '' ORDER BY doc, line_no, pos) AS postings_text,
       count(*) AS n_postings
FROM postings GROUP BY word
