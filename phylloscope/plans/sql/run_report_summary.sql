-- One report row per run: stored metadata, child counts, top five disease classes, confidence and backlog.
WITH f AS (SELECT run_id, COUNT(DISTINCT file_id) AS n FROM files GROUP BY 1),
p AS (SELECT run_id, COUNT(DISTINCT prediction_id) AS n, AVG(confidence) AS avg_c,
             COUNT(*) FILTER (WHERE is_low_confidence) AS low, COUNT(*) AS rows
      FROM predictions GROUP BY 1),
e AS (SELECT run_id, COUNT(*) AS n FROM errors GROUP BY 1),
q AS (SELECT run_id, COUNT(*) AS n FROM review_flags WHERE status = 'pending' GROUP BY 1),
c AS (SELECT run_id, predicted_class, COUNT(*) AS cnt FROM predictions
      WHERE predicted_class IS NOT NULL
        AND translate(predicted_class, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') <> 'healthy'
      GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY cnt DESC, predicted_class) AS rk FROM c),
t AS (SELECT run_id, list(struct_pack(predicted_class := predicted_class, count := cnt) ORDER BY rk) AS top
      FROM r WHERE rk <= 5 GROUP BY 1)
SELECT runs.run_id, runs.started_at, runs.finished_at, runs.notes,
       COALESCE(runs.total_files, 0)::BIGINT AS total_files,
       COALESCE(f.n, 0)::BIGINT AS files_discovered,
       COALESCE(p.n, 0)::BIGINT AS predictions_generated,
       COALESCE(runs.successful_files, 0)::BIGINT AS successful_files,
       COALESCE(runs.failed_files, 0)::BIGINT AS failed_files,
       COALESCE(e.n, 0)::BIGINT AS errors_logged,
       COALESCE(t.top, []) AS top_classes,
       COALESCE(p.avg_c, 0.0) AS average_confidence,
       COALESCE(p.low::DOUBLE / p.rows, 0.0) AS low_confidence_rate,
       COALESCE(q.n, 0)::BIGINT AS review_queue_count
FROM runs LEFT JOIN f USING (run_id) LEFT JOIN p USING (run_id) LEFT JOIN e USING (run_id)
LEFT JOIN q USING (run_id) LEFT JOIN t USING (run_id)
