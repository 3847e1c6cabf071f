-- Weekly class shares per model version (weeks from Monday, UTC) with the previous week's share.
WITH d AS (SELECT DISTINCT ON (prediction_id) * FROM predictions WHERE processed_at IS NOT NULL),
w AS (
  SELECT model_version, CAST(date_trunc('week', processed_at) AS DATE) AS week, predicted_class,
         COUNT(*)::BIGINT AS predictions
  FROM d GROUP BY 1, 2, 3
), s AS (
  SELECT *, predictions::DOUBLE / SUM(predictions) OVER (PARTITION BY model_version, week) AS share FROM w
)
SELECT s.model_version, s.week, s.predicted_class, s.predictions, s.share,
       p.share AS previous_share, s.share - p.share AS share_change
FROM s LEFT JOIN s AS p
  ON p.model_version IS NOT DISTINCT FROM s.model_version
 AND p.predicted_class IS NOT DISTINCT FROM s.predicted_class
 AND p.week = s.week - INTERVAL 7 DAY
