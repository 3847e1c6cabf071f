-- Mean non-NULL confidence and row count per exact class value.
SELECT predicted_class, AVG(confidence) AS avg_confidence, COUNT(*)::BIGINT AS prediction_count
FROM predictions
WHERE predicted_class IS NOT NULL
GROUP BY predicted_class
ORDER BY prediction_count DESC, predicted_class ASC
