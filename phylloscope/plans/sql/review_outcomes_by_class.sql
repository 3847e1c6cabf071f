-- Reviewed, rejected and agreeing flags per suggested label.
WITH n AS (
  SELECT suggested_label, status,
         lower(regexp_replace(human_label, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS h,
         lower(regexp_replace(suggested_label, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s
  FROM review_flags WHERE status IN ('reviewed', 'rejected')
)
SELECT suggested_label,
       COUNT(*) FILTER (WHERE status = 'reviewed')::BIGINT AS reviewed,
       COUNT(*) FILTER (WHERE status = 'rejected')::BIGINT AS rejected,
       COUNT(*) FILTER (WHERE status = 'reviewed' AND h = s)::BIGINT AS agreed,
       COUNT(*) FILTER (WHERE status = 'reviewed' AND h = s)::DOUBLE
         / NULLIF(COUNT(*) FILTER (WHERE status = 'reviewed'), 0) AS agreement_rate
FROM n GROUP BY suggested_label
