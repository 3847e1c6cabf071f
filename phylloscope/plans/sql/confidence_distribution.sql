-- Every prediction row with a confidence, repeats kept.
SELECT prediction_id, predicted_class, confidence, processed_at
FROM predictions
WHERE confidence IS NOT NULL
