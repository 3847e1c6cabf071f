-- Predictions per disease class over all runs; healthy (ASCII case-insensitive) and NULL dropped.
SELECT predicted_class, COUNT(*) AS count
FROM predictions
WHERE predicted_class IS NOT NULL
  AND translate(predicted_class, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') <> 'healthy'
GROUP BY predicted_class
ORDER BY count DESC, predicted_class ASC
