-- Pending flags per run and age bucket, aged against the newest flag time.
WITH t AS (SELECT GREATEST(MAX(created_at), MAX(reviewed_at)) AS as_of FROM review_flags),
p AS (
  SELECT r.run_id, r.created_at,
         (epoch_us(t.as_of) - epoch_us(r.created_at)) / 86400000000.0 AS days
  FROM review_flags r, t WHERE r.status = 'pending'
)
SELECT run_id,
       CASE WHEN created_at IS NULL THEN 'unknown' WHEN days >= 30 THEN 'over_30d'
            WHEN days >= 7 THEN '7d_to_30d' WHEN days >= 1 THEN '1d_to_7d' ELSE 'under_1d' END AS age_bucket,
       COUNT(*)::BIGINT AS pending_flags, MIN(created_at) AS oldest_created_at
FROM p GROUP BY 1, 2
