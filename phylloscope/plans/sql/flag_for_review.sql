-- A pending flag for every normalised raw score strictly below 0.6.
WITH t AS (
  SELECT *, regexp_replace(confidence, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS txt
  FROM raw_scores
), v AS (
  SELECT *, CASE WHEN lower(txt) IN ('inf', '+inf', 'infinity', '+infinity') THEN 1.0::DOUBLE
                 WHEN lower(txt) IN ('-inf', '-infinity', 'nan', '+nan', '-nan') THEN 0.0::DOUBLE
                 WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(txt AS DOUBLE)
                 ELSE 0.0::DOUBLE END AS raw
  FROM t
), c AS (
  SELECT *, CAST(printf('%.4f', LEAST(GREATEST(CASE WHEN raw IS NULL OR isnan(raw) THEN 0.0 ELSE raw END, 0.0), 1.0)) AS DOUBLE) AS conf
  FROM v
)
SELECT score_id, path, 'low confidence (' || printf('%.4f', conf) || ' < 0.6000)' AS reason,
       COALESCE(predicted_class, 'unknown') AS suggested_label, CAST(NULL AS VARCHAR) AS human_label,
       'pending' AS status
FROM c WHERE conf < 0.6
