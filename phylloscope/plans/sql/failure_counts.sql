-- Failed files summed from runs (NULL as 0) next to the number of error rows.
SELECT (SELECT COALESCE(SUM(failed_files), 0) FROM runs)::BIGINT AS failed_files,
       (SELECT COUNT(*) FROM errors)::BIGINT AS errors_logged
