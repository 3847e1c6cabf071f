-- Runs started per UTC day with files recorded, open runs and mean duration of finished runs.
SELECT CAST(started_at AS DATE) AS run_date, COUNT(*)::BIGINT AS runs_started,
       COALESCE(SUM(total_files), 0)::BIGINT AS files_recorded,
       COUNT(*) FILTER (WHERE finished_at IS NULL)::BIGINT AS open_runs,
       AVG((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) AS mean_duration_seconds
FROM runs WHERE started_at IS NOT NULL
GROUP BY 1
