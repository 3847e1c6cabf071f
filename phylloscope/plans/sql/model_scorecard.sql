-- Precision and recall of each model version per class, against the latest human labels.
WITH truth AS (
  SELECT file_id, lower(regexp_replace(human_label, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS t
  FROM review_flags
  WHERE status = 'reviewed' AND regexp_replace(human_label, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY file_id
                             ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
), l AS (
  SELECT model_version AS v, file_id,
         NULLIF(lower(regexp_replace(predicted_class, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS p
  FROM predictions WHERE model_version IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_version, file_id
                             ORDER BY processed_at DESC NULLS LAST, prediction_id DESC) = 1
), j AS (SELECT v, p, t FROM l JOIN truth USING (file_id)),
k AS (SELECT v, t AS c FROM j UNION SELECT v, p FROM j WHERE p IS NOT NULL),
n AS (
  SELECT k.v, k.c, COUNT(*) FILTER (WHERE t = c) AS true_files, COUNT(*) FILTER (WHERE p = c) AS predicted_files,
         COUNT(*) FILTER (WHERE t = c AND p = c) AS correct_files
  FROM k JOIN j ON j.v = k.v GROUP BY k.v, k.c
)
SELECT v AS model_version, c AS class, true_files, predicted_files, correct_files,
       correct_files / NULLIF(predicted_files, 0) AS precision, correct_files / NULLIF(true_files, 0) AS recall
FROM n
