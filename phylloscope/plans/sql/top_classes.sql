-- The five most frequent disease classes of each run, ranked.
WITH c AS (
  SELECT run_id, predicted_class, COUNT(*)::BIGINT AS count
  FROM predictions
  WHERE predicted_class IS NOT NULL
    AND translate(predicted_class, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') <> 'healthy'
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY count DESC, predicted_class ASC) AS INTEGER) AS rank
  FROM c
)
SELECT run_id, rank, predicted_class, count FROM r WHERE rank <= 5
