-- Stored run columns plus per-child distinct counts, each child aggregated on its own.
WITH f AS (SELECT run_id, COUNT(DISTINCT file_id) AS n FROM files GROUP BY 1),
     p AS (SELECT run_id, COUNT(DISTINCT prediction_id) AS n,
                  COUNT(DISTINCT prediction_id) FILTER (WHERE is_low_confidence) AS low
           FROM predictions GROUP BY 1),
     e AS (SELECT run_id, COUNT(DISTINCT error_id) AS n FROM errors GROUP BY 1)
SELECT r.run_id, r.started_at, r.finished_at, r.total_files, r.successful_files, r.failed_files,
       r.avg_confidence, r.notes,
       COALESCE(f.n, 0)::BIGINT AS files_discovered, COALESCE(p.n, 0)::BIGINT AS predictions_generated,
       COALESCE(e.n, 0)::BIGINT AS errors_logged, COALESCE(p.low, 0)::BIGINT AS low_confidence_predictions
FROM runs r LEFT JOIN f USING (run_id) LEFT JOIN p USING (run_id) LEFT JOIN e USING (run_id)
ORDER BY r.started_at DESC NULLS LAST, r.run_id DESC
