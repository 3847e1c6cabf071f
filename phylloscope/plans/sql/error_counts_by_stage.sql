-- Distinct errors per run and stage with first and last occurrence.
SELECT run_id, stage, COUNT(DISTINCT error_id)::BIGINT AS error_count,
       MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM errors
GROUP BY run_id, stage
