-- Flags after applying the earliest valid decision to each pending flag.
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
