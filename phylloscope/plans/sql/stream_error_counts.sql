-- Distinct errors per UTC day of creation and exact stage.
SELECT CAST(created_at AS DATE) AS error_date, stage, COUNT(DISTINCT error_id)::BIGINT AS error_count
FROM errors WHERE created_at IS NOT NULL
GROUP BY 1, 2
