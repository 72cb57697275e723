WITH c AS (SELECT DISTINCT change_id, path, op, text, changed_at FROM file_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, change_id DESC) AS rn FROM c),
snapshot AS (
  SELECT path, string_split(path, '/')[-1] AS doc, text, changed_at, change_id FROM r WHERE rn = 1 AND op = 'put')
SELECT path, doc, text, changed_at, change_id FROM snapshot
