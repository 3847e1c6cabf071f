-- The newest run's stored totals with its prediction counts.
WITH r AS (SELECT * FROM runs ORDER BY started_at DESC NULLS LAST, run_id DESC LIMIT 1)
SELECT r.run_id, r.started_at, r.finished_at, r.total_files, r.successful_files, r.failed_files, r.avg_confidence,
       (SELECT COUNT(*) FROM predictions p WHERE p.run_id = r.run_id)::BIGINT AS predictions_generated,
       (SELECT COUNT(*) FROM predictions p WHERE p.run_id = r.run_id AND p.is_low_confidence)::BIGINT AS low_confidence_predictions
FROM r
