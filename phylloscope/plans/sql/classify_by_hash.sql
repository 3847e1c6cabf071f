-- Inbox candidates no keyword matches, classified by the SHA-256 of the lower-cased name.
WITH c AS (
  SELECT DISTINCT path, substr(path, length(inbox_dir) + 2) AS filename
  FROM inbox_files
  WHERE NOT is_dir AND starts_with(path, inbox_dir || '/')
), n AS (
  SELECT path, filename, lower(replace(filename, 'İ', 'i' || chr(775))) AS l, sha256(lower(replace(filename, 'İ', 'i' || chr(775)))) AS h,
         lower(regexp_extract(filename, '^(?s:.+)(\.[^.]*)$', 1)) AS suffix
  FROM c WHERE strpos(filename, '/') = 0
)
SELECT path, filename,
       (['blight', 'leaf_spot', 'powdery_mildew', 'rust', 'root_rot', 'scab', 'healthy'])
         [CAST(('0x' || substr(h, 1, 8))::BIGINT % 7 AS INTEGER) + 1] AS predicted_class,
       (55 + ('0x' || substr(h, 9, 4))::BIGINT % 35)::DOUBLE / 100 AS confidence,
       'stub_hash' AS source_type,
       'No keyword matched; used deterministic hash fallback.' AS notes
FROM n
WHERE suffix IN ('.jpg', '.jpeg', '.png')
  AND NOT (contains(l, 'healthy') OR contains(l, 'blight') OR contains(l, 'rust') OR contains(l, 'spot')
           OR contains(l, 'mildew') OR contains(l, 'rot') OR contains(l, 'scab'))
