-- The twenty most recently started runs.
SELECT run_id, started_at, finished_at, total_files, successful_files, failed_files, avg_confidence, notes
FROM runs ORDER BY started_at DESC NULLS LAST, run_id DESC LIMIT 20
