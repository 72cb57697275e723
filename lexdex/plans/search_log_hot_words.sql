WITH requests AS (SELECT DISTINCT request_id, query, mode, session_id, issued_at FROM search_log),
asked AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(issued_at) / 86400000000) AS INTEGER) AS day,
         lower(regexp_replace(replace(query, 'İ', 'i' || chr(775)), '(\p{L})Σ([.:''^`]*)([^\p{L}.:''^`]|$)', '\1ς\2\3', 'g')) AS word
  FROM requests),
totals AS (SELECT day, count(*) AS n_day FROM asked GROUP BY day),
counts AS (SELECT day, word, count(*) AS n_requests FROM asked WHERE word IS NOT NULL AND word <> '' GROUP BY day, word),
ranked AS (
  SELECT c.day, row_number() OVER (PARTITION BY c.day ORDER BY c.n_requests DESC, c.word) AS rank,
         c.word, c.n_requests, c.n_requests / t.n_day AS share
  FROM counts c JOIN totals t ON t.day = c.day)
SELECT day, rank, word, n_requests, share FROM ranked WHERE rank <= 10
