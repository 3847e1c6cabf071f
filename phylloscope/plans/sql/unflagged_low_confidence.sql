-- Low-confidence predictions without a flag of any status for the same run and file.
SELECT p.run_id, p.file_id, f.filename, p.predicted_class, p.confidence, p.processed_at
FROM predictions p LEFT JOIN files f ON f.file_id = p.file_id
WHERE p.is_low_confidence
  AND NOT EXISTS (SELECT 1 FROM review_flags r WHERE r.run_id = p.run_id AND r.file_id = p.file_id)
