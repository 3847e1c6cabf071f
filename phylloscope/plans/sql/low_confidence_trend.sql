-- Per UTC day: total and low-confidence predictions, rate and percentage.
SELECT CAST(processed_at AS DATE) AS prediction_date,
       COUNT(*)::BIGINT AS total_predictions,
       COUNT(*) FILTER (WHERE is_low_confidence)::BIGINT AS low_confidence_predictions,
       COUNT(*) FILTER (WHERE is_low_confidence)::DOUBLE / COUNT(*) AS low_confidence_rate,
       COUNT(*) FILTER (WHERE is_low_confidence)::DOUBLE / COUNT(*) * 100.0 AS low_confidence_percent
FROM predictions
WHERE processed_at IS NOT NULL
GROUP BY 1
ORDER BY 1
