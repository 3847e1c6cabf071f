-- Files with two or more distinct predictions, their time span and whether the class changed.
WITH d AS (SELECT DISTINCT ON (prediction_id) * FROM predictions)
SELECT file_id, COUNT(*)::BIGINT AS predictions, MIN(processed_at) AS first_processed_at,
       MAX(processed_at) AS last_processed_at,
       (epoch_us(MAX(processed_at)) - epoch_us(MIN(processed_at))) / 3600000000.0 AS hours_between,
       (COUNT(DISTINCT predicted_class) + CASE WHEN COUNT(*) FILTER (WHERE predicted_class IS NULL) > 0 THEN 1 ELSE 0 END) > 1 AS class_changed
FROM d GROUP BY file_id HAVING COUNT(*) > 1
