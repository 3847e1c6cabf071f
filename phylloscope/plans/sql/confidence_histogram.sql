-- Predictions per twentieth of [0, 1] and class; values read as their shortest decimal, 1.0 in bin 20.
WITH d AS (
  SELECT predicted_class, CAST(CAST(confidence AS VARCHAR) AS DECIMAL(38, 18)) AS c
  FROM predictions
  WHERE confidence IS NOT NULL AND confidence >= 0 AND confidence <= 1
)
SELECT CAST(LEAST(FLOOR(c * 20) + 1, 20) AS INTEGER) AS bin,
       (LEAST(FLOOR(c * 20) + 1, 20) - 1)::DOUBLE / 20 AS bin_start,
       LEAST(FLOOR(c * 20) + 1, 20)::DOUBLE / 20 AS bin_end,
       predicted_class, COUNT(*)::BIGINT AS count
FROM d
GROUP BY 1, 2, 3, 4
ORDER BY bin, predicted_class NULLS FIRST
