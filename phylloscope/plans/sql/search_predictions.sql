-- Prediction details matching 'spot' in name or class, any class, confidence (NULL as 0) at least 0.55.
SELECT p.prediction_id, p.run_id, f.filename, p.predicted_class, p.confidence, p.model_version,
       p.is_low_confidence, p.processed_at
FROM predictions p LEFT JOIN files f ON f.file_id = p.file_id
WHERE (regexp_matches(lower(COALESCE(f.filename, '')), 'spot')
       OR regexp_matches(lower(COALESCE(p.predicted_class, '')), 'spot'))
  AND COALESCE(p.confidence, 0) >= 0.55
