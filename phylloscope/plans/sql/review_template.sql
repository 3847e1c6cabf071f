-- Pending flags in context or, only when none is pending, unflagged low-confidence predictions.
WITH pending AS (
  SELECT r.review_id, r.run_id, r.file_id, f.filename, p.predicted_class, p.confidence, r.human_label, r.status
  FROM review_flags r
  LEFT JOIN files f ON f.file_id = r.file_id
  LEFT JOIN predictions p ON p.file_id = r.file_id AND p.run_id = r.run_id
  WHERE r.status = 'pending'
), fallback AS (
  SELECT CAST(NULL AS BIGINT) AS review_id, p.run_id, p.file_id, f.filename, p.predicted_class, p.confidence,
         CAST(NULL AS VARCHAR) AS human_label, 'pending' AS status
  FROM predictions p LEFT JOIN files f ON f.file_id = p.file_id
  WHERE p.is_low_confidence
    AND NOT EXISTS (SELECT 1 FROM review_flags r WHERE r.run_id = p.run_id AND r.file_id = p.file_id)
)
SELECT * FROM pending
UNION ALL
SELECT * FROM fallback WHERE NOT EXISTS (SELECT 1 FROM review_flags WHERE status = 'pending')
