-- Predictions per UTC day of processing and exact class (NULL its own group).
SELECT CAST(processed_at AS DATE) AS prediction_date, predicted_class, COUNT(*)::BIGINT AS prediction_count
FROM predictions
WHERE processed_at IS NOT NULL
GROUP BY 1, 2
ORDER BY prediction_date ASC, predicted_class ASC NULLS FIRST
