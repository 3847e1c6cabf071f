-- Each observed path's first ready episode.
WITH o AS (
  SELECT DISTINCT path, size_bytes, mtime_ns, observed_at FROM file_observations
  WHERE path IS NOT NULL AND observed_at IS NOT NULL
), l AS (
  SELECT *, LAG(size_bytes) OVER w AS ps, LAG(mtime_ns) OVER w AS pm,
         LAG(observed_at) OVER w AS pt,
         ROW_NUMBER() OVER w AS rn
  FROM o WINDOW w AS (PARTITION BY path ORDER BY observed_at, size_bytes NULLS LAST, mtime_ns NULLS LAST)
), s AS (
  SELECT *, CASE WHEN size_bytes IS NOT NULL
                  AND (rn = 1 OR ps IS NULL OR ps IS DISTINCT FROM size_bytes OR pm IS DISTINCT FROM mtime_ns)
                 THEN rn END AS start_rn
  FROM l
), e AS (
  SELECT *, MAX(start_rn) OVER (PARTITION BY path ORDER BY rn ROWS UNBOUNDED PRECEDING) AS ep
  FROM s
), m AS (
  SELECT e.*, FIRST_VALUE(observed_at) OVER (PARTITION BY path, ep ORDER BY rn) AS ep_start
  FROM e WHERE size_bytes IS NOT NULL AND ep IS NOT NULL
), r AS (SELECT path, ep_start AS episode_start,
       MIN(observed_at) FILTER (WHERE epoch_us(observed_at) - epoch_us(ep_start) >= 3000000) AS ready_at,
       ANY_VALUE(size_bytes) AS size_bytes, ANY_VALUE(mtime_ns) AS mtime_ns
FROM m GROUP BY path, ep, ep_start
HAVING MIN(observed_at) FILTER (WHERE epoch_us(observed_at) - epoch_us(ep_start) >= 3000000) IS NOT NULL
)
SELECT path, MIN(ready_at) AS ready_at, arg_min(size_bytes, ready_at) AS size_bytes, arg_min(mtime_ns, ready_at) AS mtime_ns
FROM r GROUP BY path
