-- Share of a disease among a day's predictions against its share in the 28 days before.
WITH p AS (
  SELECT CAST(processed_at AS DATE) AS d, predicted_class AS c
  FROM (SELECT DISTINCT * FROM predictions) WHERE processed_at IS NOT NULL
), rows_of AS (
  SELECT d, c, COUNT(*) AS n FROM p WHERE c IS NOT NULL AND translate(c, 'HEALTY', 'healty') <> 'healthy'
  GROUP BY d, c
), limits AS (
  SELECT r.d, r.c, r.n, (SELECT COUNT(*) FROM p WHERE p.d = r.d) AS total,
         (SELECT COUNT(*) FROM p WHERE p.d BETWEEN r.d - 28 AND r.d - 1 AND p.c = r.c)
         / NULLIF((SELECT COUNT(*) FROM p WHERE p.d BETWEEN r.d - 28 AND r.d - 1), 0) AS share
  FROM rows_of r
)
SELECT d AS prediction_date, c AS predicted_class, n AS class_count, total AS day_total,
       share AS baseline_share, share + 3 * sqrt(share * (1 - share) / total) AS upper_limit,
       n / total > share + 3 * sqrt(share * (1 - share) / total) AS is_alert
FROM limits
