-- Inbox candidates classified by the first keyword rule their lower-cased name contains.
WITH c AS (
  SELECT DISTINCT path, substr(path, length(inbox_dir) + 2) AS filename
  FROM inbox_files
  WHERE NOT is_dir AND starts_with(path, inbox_dir || '/')
), n AS (
  SELECT path, filename, lower(replace(filename, 'İ', 'i' || chr(775))) AS l,
         lower(regexp_extract(filename, '^(?s:.+)(\.[^.]*)$', 1)) AS suffix
  FROM c WHERE strpos(filename, '/') = 0
), r AS (
  SELECT path, filename,
         CASE WHEN contains(l, 'healthy') THEN 'healthy'
              WHEN contains(l, 'blight') THEN 'blight'
              WHEN contains(l, 'rust') THEN 'rust'
              WHEN contains(l, 'spot') THEN 'spot'
              WHEN contains(l, 'mildew') THEN 'mildew'
              WHEN contains(l, 'rot') THEN 'rot'
              WHEN contains(l, 'scab') THEN 'scab' END AS keyword
  FROM n WHERE suffix IN ('.jpg', '.jpeg', '.png')
)
SELECT path, filename,
       CASE keyword WHEN 'spot' THEN 'leaf_spot' WHEN 'mildew' THEN 'powdery_mildew'
                    WHEN 'rot' THEN 'root_rot' ELSE keyword END AS predicted_class,
       CASE WHEN keyword = 'healthy' THEN 0.97 ELSE 0.88 END::DOUBLE AS confidence,
       'stub_rule' AS source_type,
       CASE WHEN keyword = 'healthy' THEN 'Matched healthy keyword in filename.'
            ELSE 'Matched disease keyword ''' || keyword || ''' in filename.' END AS notes
FROM r WHERE keyword IS NOT NULL
