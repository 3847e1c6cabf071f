-- Distinct predictions per UTC day of processing and exact class.
SELECT CAST(processed_at AS DATE) AS prediction_date, predicted_class,
       COUNT(DISTINCT prediction_id)::BIGINT AS prediction_count
FROM predictions WHERE processed_at IS NOT NULL
GROUP BY 1, 2
