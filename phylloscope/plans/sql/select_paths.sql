-- Scored paths in scoring order, kept when they are inbox candidates, first occurrence only.
WITH c AS (
  SELECT DISTINCT path FROM (
    SELECT path, substr(path, length(inbox_dir) + 2) AS filename FROM inbox_files
    WHERE NOT is_dir AND starts_with(path, inbox_dir || '/')
  ) WHERE strpos(filename, '/') = 0
    AND lower(regexp_extract(filename, '^(?s:.+)(\.[^.]*)$', 1)) IN ('.jpg', '.jpeg', '.png')
), k AS (
  SELECT s.path, s.scored_at, s.score_id,
         ROW_NUMBER() OVER (PARTITION BY s.path ORDER BY s.scored_at, s.score_id) AS occurrence
  FROM raw_scores s JOIN c ON c.path = s.path
)
SELECT path, ROW_NUMBER() OVER (ORDER BY scored_at, score_id)::BIGINT AS position
FROM k WHERE occurrence = 1
