WITH h AS (SELECT path, modification_time, md5(content) AS file_hash FROM landing_files),
firsts AS (SELECT file_hash, arg_min(path, (modification_time, path)) AS first_path FROM h GROUP BY 1),
d AS (
  SELECT h.path, h.file_hash,
         coalesce(l.original_path, CASE WHEN h.path <> f.first_path THEN f.first_path END) AS duplicate_of
  FROM h JOIN firsts f USING (file_hash) LEFT JOIN file_ledger l USING (file_hash)
)
SELECT path, file_hash, duplicate_of IS NOT NULL AS is_duplicate, duplicate_of FROM d
