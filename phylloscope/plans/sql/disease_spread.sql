-- Files per disease and source folder, from the final class of every file.
WITH final AS (
-- Final class of every file: the label of its latest finished review, else its latest prediction.
WITH flags AS (
  WITH d AS (
    SELECT review_id,
           regexp_replace(human_label, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label,
           status, decided_at, decision_id
    FROM review_decisions
    WHERE status IN ('reviewed', 'rejected')
  ), v AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY decided_at, decision_id) AS rn
    FROM d WHERE label IS NOT NULL AND label <> ''
  )
  SELECT r.review_id, r.run_id, r.file_id, r.reason, r.suggested_label,
         CASE WHEN r.status = 'pending' AND v.review_id IS NOT NULL THEN v.label ELSE r.human_label END AS human_label,
         CASE WHEN r.status = 'pending' AND v.review_id IS NOT NULL THEN v.status ELSE r.status END AS status,
         r.created_at,
         CASE WHEN r.status = 'pending' AND v.review_id IS NOT NULL THEN v.decided_at ELSE r.reviewed_at END AS reviewed_at
  FROM review_flags r LEFT JOIN v ON v.review_id = r.review_id AND v.rn = 1
), h AS (
  SELECT file_id, review_id, regexp_replace(human_label, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS human_label, reviewed_at
  FROM flags WHERE status = 'reviewed' AND regexp_replace(human_label, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY file_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
), p AS (
  SELECT file_id, predicted_class, model_version FROM predictions
  QUALIFY ROW_NUMBER() OVER (PARTITION BY file_id ORDER BY processed_at DESC NULLS LAST, prediction_id DESC) = 1
)
SELECT file_id, predicted_class, model_version, review_id, human_label, reviewed_at,
       COALESCE(human_label, predicted_class) AS final_class,
       human_label IS NOT NULL AND lower(human_label) IS DISTINCT FROM
         lower(regexp_replace(predicted_class, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS is_corrected
FROM p FULL JOIN h USING (file_id)
), found AS (
  SELECT lower(regexp_replace(final_class, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS disease,
         regexp_extract(original_path, '(?s)^(.*)[/\\]', 1) AS place, discovered_at
  FROM final JOIN files USING (file_id)
  WHERE original_path IS NOT NULL AND final_class IS NOT NULL
), totals AS (
  SELECT place, COUNT(*) AS place_files FROM found WHERE disease <> '' GROUP BY place
), spread AS (
  SELECT disease, place, COUNT(*) AS file_count, MIN(discovered_at) AS first_seen, MAX(discovered_at) AS last_seen
  FROM found WHERE disease NOT IN ('', 'healthy') GROUP BY disease, place
)
SELECT disease, place, file_count, place_files::BIGINT AS place_files, file_count / place_files AS share,
       first_seen, last_seen,
       ROW_NUMBER() OVER (PARTITION BY disease ORDER BY first_seen NULLS LAST, place) AS arrival
FROM spread JOIN totals USING (place)
