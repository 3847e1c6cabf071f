-- Key, not-null and foreign-key violations of the five lineage tables.
WITH dup AS (
  SELECT 'runs' AS table_name, run_id AS key_value, COUNT(*) AS n, COUNT(DISTINCT (run_id, started_at, finished_at, total_files, successful_files, failed_files, avg_confidence, notes)) AS d FROM runs WHERE run_id IS NOT NULL GROUP BY run_id
  UNION ALL SELECT 'files', CAST(file_id AS VARCHAR), COUNT(*), COUNT(DISTINCT (file_id, run_id, original_path, filename, extension, file_size_bytes, discovered_at, processed_at, status)) FROM files WHERE file_id IS NOT NULL GROUP BY file_id
  UNION ALL SELECT 'predictions', CAST(prediction_id AS VARCHAR), COUNT(*), COUNT(DISTINCT (prediction_id, run_id, file_id, predicted_class, confidence, model_version, is_low_confidence, source_type, processed_at)) FROM predictions WHERE prediction_id IS NOT NULL GROUP BY prediction_id
  UNION ALL SELECT 'errors', CAST(error_id AS VARCHAR), COUNT(*), COUNT(DISTINCT (error_id, run_id, filename, stage, error_message, created_at)) FROM errors WHERE error_id IS NOT NULL GROUP BY error_id
  UNION ALL SELECT 'review_flags', CAST(review_id AS VARCHAR), COUNT(*), COUNT(DISTINCT (review_id, run_id, file_id, reason, suggested_label, human_label, status, created_at, reviewed_at)) FROM review_flags WHERE review_id IS NOT NULL GROUP BY review_id
), nulls AS (
  SELECT 'runs' AS table_name, run_id AS key_value, 'run_id' AS detail FROM runs WHERE run_id IS NULL
  UNION ALL SELECT 'files', CAST(file_id AS VARCHAR), 'file_id' FROM files WHERE file_id IS NULL
  UNION ALL SELECT 'files', CAST(file_id AS VARCHAR), 'run_id' FROM files WHERE run_id IS NULL
  UNION ALL SELECT 'predictions', CAST(prediction_id AS VARCHAR), 'prediction_id' FROM predictions WHERE prediction_id IS NULL
  UNION ALL SELECT 'predictions', CAST(prediction_id AS VARCHAR), 'run_id' FROM predictions WHERE run_id IS NULL
  UNION ALL SELECT 'predictions', CAST(prediction_id AS VARCHAR), 'file_id' FROM predictions WHERE file_id IS NULL
  UNION ALL SELECT 'errors', CAST(error_id AS VARCHAR), 'error_id' FROM errors WHERE error_id IS NULL
  UNION ALL SELECT 'errors', CAST(error_id AS VARCHAR), 'run_id' FROM errors WHERE run_id IS NULL
  UNION ALL SELECT 'review_flags', CAST(review_id AS VARCHAR), 'review_id' FROM review_flags WHERE review_id IS NULL
  UNION ALL SELECT 'review_flags', CAST(review_id AS VARCHAR), 'run_id' FROM review_flags WHERE run_id IS NULL
  UNION ALL SELECT 'review_flags', CAST(review_id AS VARCHAR), 'file_id' FROM review_flags WHERE file_id IS NULL
), orphans AS (
  SELECT 'files' AS table_name, CAST(file_id AS VARCHAR) AS key_value, 'run_id' AS detail FROM files WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM runs WHERE run_id IS NOT NULL)
  UNION ALL SELECT 'predictions', CAST(prediction_id AS VARCHAR), 'run_id' FROM predictions WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM runs WHERE run_id IS NOT NULL)
  UNION ALL SELECT 'predictions', CAST(prediction_id AS VARCHAR), 'file_id' FROM predictions WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM files WHERE file_id IS NOT NULL)
  UNION ALL SELECT 'errors', CAST(error_id AS VARCHAR), 'run_id' FROM errors WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM runs WHERE run_id IS NOT NULL)
  UNION ALL SELECT 'review_flags', CAST(review_id AS VARCHAR), 'run_id' FROM review_flags WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM runs WHERE run_id IS NOT NULL)
  UNION ALL SELECT 'review_flags', CAST(review_id AS VARCHAR), 'file_id' FROM review_flags WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM files WHERE file_id IS NOT NULL)
)
SELECT table_name, 'duplicate_key' AS violation, key_value,
       CASE WHEN d = 1 THEN 'identical' ELSE 'conflicting' END AS detail, n::BIGINT AS row_count
FROM dup WHERE n > 1
UNION ALL
SELECT table_name, 'null_key', key_value, detail, COUNT(*)::BIGINT FROM nulls GROUP BY 1, 2, 3, 4
UNION ALL
SELECT table_name, 'missing_parent', key_value, detail, COUNT(*)::BIGINT FROM orphans GROUP BY 1, 2, 3, 4
