-- Stored run totals next to child-table counts, for every run id seen in any of the four tables.
WITH ids AS (SELECT run_id FROM runs UNION SELECT run_id FROM files
             UNION SELECT run_id FROM predictions UNION SELECT run_id FROM errors),
     f AS (SELECT run_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'processed') AS ok FROM files GROUP BY 1),
     p AS (SELECT run_id, COUNT(DISTINCT prediction_id) AS n FROM predictions GROUP BY 1),
     e AS (SELECT run_id, COUNT(DISTINCT error_id) AS n FROM errors GROUP BY 1)
SELECT ids.run_id, r.run_id IS NOT NULL AS in_runs, r.total_files, r.successful_files,
       COALESCE(f.n, 0)::BIGINT AS files_found, COALESCE(f.ok, 0)::BIGINT AS processed_found,
       COALESCE(p.n, 0)::BIGINT AS predictions_found, COALESCE(e.n, 0)::BIGINT AS errors_found,
       r.total_files = COALESCE(f.n, 0) AS files_match
FROM ids LEFT JOIN runs r USING (run_id) LEFT JOIN f USING (run_id)
     LEFT JOIN p USING (run_id) LEFT JOIN e USING (run_id)
