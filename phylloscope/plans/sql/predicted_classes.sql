-- Distinct classes holding a character other than white space.
SELECT DISTINCT predicted_class
FROM predictions
WHERE predicted_class IS NOT NULL
  AND regexp_matches(predicted_class, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
ORDER BY predicted_class
