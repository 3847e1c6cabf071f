-- Volume, files, mean confidence, low-confidence share and active period per model version.
SELECT model_version, COUNT(*)::BIGINT AS prediction_count, COUNT(DISTINCT file_id)::BIGINT AS file_count,
       AVG(confidence) AS avg_confidence,
       COUNT(*) FILTER (WHERE is_low_confidence)::DOUBLE / COUNT(*) AS low_confidence_rate,
       MIN(processed_at) AS first_processed_at, MAX(processed_at) AS last_processed_at
FROM predictions
GROUP BY model_version
