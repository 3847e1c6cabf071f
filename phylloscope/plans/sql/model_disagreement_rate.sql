-- Every pair of model versions over the files that both scored.
WITH l AS (
  SELECT model_version AS v, file_id,
         lower(regexp_replace(predicted_class, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS c
  FROM predictions WHERE model_version IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_version, file_id
                             ORDER BY processed_at DESC NULLS LAST, prediction_id DESC) = 1
)
SELECT a.v AS version_a, b.v AS version_b, COUNT(*) AS common_files,
       COUNT(*) FILTER (WHERE a.c IS DISTINCT FROM b.c) AS differing_files,
       COUNT(*) FILTER (WHERE a.c IS DISTINCT FROM b.c) / COUNT(*) AS disagreement_rate
FROM l a JOIN l b ON a.file_id = b.file_id AND a.v < b.v
GROUP BY a.v, b.v
