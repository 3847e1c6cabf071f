-- Every prediction with its file's name, newest first.
SELECT p.prediction_id, p.run_id, f.filename, p.predicted_class, p.confidence, p.model_version,
       p.is_low_confidence, p.processed_at
FROM predictions p LEFT JOIN files f ON f.file_id = p.file_id
ORDER BY p.processed_at DESC NULLS LAST, p.prediction_id DESC
