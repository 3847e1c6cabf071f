-- Healthy and diseased prediction counts; NULL classes count in neither.
SELECT
  COUNT(*) FILTER (WHERE translate(predicted_class, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'healthy')::BIGINT AS healthy,
  COUNT(*) FILTER (WHERE predicted_class IS NOT NULL
                   AND translate(predicted_class, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') <> 'healthy')::BIGINT AS diseased
FROM predictions
