-- All events of each file in order of time.
WITH e AS (
  SELECT DISTINCT file_id, 1 AS o, 'discovered' AS event, discovered_at AS event_at, run_id,
         file_id AS source_id, original_path AS detail FROM files
  UNION ALL
  SELECT file_id, 2, 'predicted', processed_at, run_id, prediction_id, predicted_class
  FROM (SELECT DISTINCT * FROM predictions)
  UNION ALL
  SELECT f.file_id, 3, 'error', e.created_at, e.run_id, e.error_id, e.error_message
  FROM (SELECT DISTINCT * FROM errors) e
  LEFT JOIN (SELECT DISTINCT file_id, run_id, filename FROM files) f
    ON f.run_id = e.run_id AND f.filename = e.filename
  UNION ALL
  SELECT file_id, 4, 'flagged', created_at, run_id, review_id, reason
  FROM (SELECT DISTINCT * FROM review_flags)
  UNION ALL
  SELECT file_id, 5, 'reviewed', reviewed_at, run_id, review_id, human_label
  FROM (SELECT DISTINCT * FROM review_flags) WHERE reviewed_at IS NOT NULL
)
SELECT file_id,
       CASE WHEN file_id IS NOT NULL THEN ROW_NUMBER() OVER (
         PARTITION BY file_id ORDER BY event_at ASC NULLS LAST, o, source_id) END AS position,
       event, event_at, run_id, source_id, detail
FROM e
