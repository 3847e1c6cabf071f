-- Share of rows whose stored low-confidence flag is true; 0.0 without rows.
SELECT COALESCE(COUNT(*) FILTER (WHERE is_low_confidence)::DOUBLE / NULLIF(COUNT(*), 0), 0.0) AS low_confidence_rate
FROM predictions
