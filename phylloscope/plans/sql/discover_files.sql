-- Supported regular files directly inside each inbox directory, one row per path.
WITH e AS (
  SELECT path, inbox_dir, size_bytes, modified_at, substr(path, length(inbox_dir) + 2) AS filename
  FROM inbox_files
  WHERE NOT is_dir AND starts_with(path, inbox_dir || '/')
), n AS (
  SELECT *, lower(regexp_extract(filename, '^(?s:.+)(\.[^.]*)$', 1)) AS suffix
  FROM e WHERE strpos(filename, '/') = 0
)
SELECT DISTINCT path, inbox_dir, filename, suffix, size_bytes, modified_at
FROM n WHERE suffix IN ('.jpg', '.jpeg', '.png')
