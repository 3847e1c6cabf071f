-- Per file, the prediction with the latest time (NULL oldest), ties to the larger id.
SELECT DISTINCT prediction_id, run_id, file_id, predicted_class, confidence, model_version,
       is_low_confidence, source_type, processed_at
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY file_id
                               ORDER BY processed_at DESC NULLS LAST, prediction_id DESC) AS rn
  FROM predictions
) WHERE rn = 1
