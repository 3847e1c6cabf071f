-- Supported inbox files whose path is not recorded in files, per inbox directory.
WITH e AS (
  SELECT path, inbox_dir, size_bytes, modified_at, substr(path, length(inbox_dir) + 2) AS filename
  FROM inbox_files
  WHERE NOT is_dir AND starts_with(path, inbox_dir || '/')
), c AS (
  SELECT DISTINCT path, inbox_dir, size_bytes, modified_at FROM e
  WHERE strpos(filename, '/') = 0
    AND lower(regexp_extract(filename, '^(?s:.+)(\.[^.]*)$', 1)) IN ('.jpg', '.jpeg', '.png')
)
SELECT inbox_dir, COUNT(*)::BIGINT AS waiting_files, SUM(size_bytes)::BIGINT AS waiting_bytes,
       MIN(modified_at) AS oldest_modified_at
FROM c WHERE path NOT IN (SELECT original_path FROM files WHERE original_path IS NOT NULL)
GROUP BY inbox_dir
