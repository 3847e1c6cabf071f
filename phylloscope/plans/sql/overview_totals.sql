-- Number of runs, predictions and review flags.
SELECT (SELECT COUNT(*) FROM runs)::BIGINT AS total_runs,
       (SELECT COUNT(*) FROM predictions)::BIGINT AS total_predictions,
       (SELECT COUNT(*) FROM review_flags)::BIGINT AS total_review_flags
