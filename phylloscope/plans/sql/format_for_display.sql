-- Prediction details as display text.
SELECT p.prediction_id, p.run_id,
       CASE WHEN f.filename IS NULL OR NOT regexp_matches(f.filename, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN '—' ELSE f.filename END AS filename_text,
       CASE WHEN p.predicted_class IS NULL OR NOT regexp_matches(p.predicted_class, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN '—' ELSE p.predicted_class END AS class_text,
       CASE WHEN p.confidence IS NULL THEN '—' ELSE printf('%.2f', p.confidence * 100) || '%' END AS confidence_text,
       CASE WHEN p.is_low_confidence THEN 'Yes' ELSE 'No' END AS low_confidence_text,
       CASE WHEN p.processed_at IS NULL THEN '—'
            WHEN microsecond(p.processed_at) % 1000000 = 0 THEN strftime(p.processed_at, '%Y-%m-%dT%H:%M:%S') || '+00:00'
            ELSE strftime(p.processed_at, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' END AS processed_text
FROM predictions p LEFT JOIN files f ON f.file_id = p.file_id
