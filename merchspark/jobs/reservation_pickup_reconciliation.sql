WITH trimmed AS (
  SELECT file_name, line_id, list_transform(string_split(line, ','), lambda x: nullif(trim(x, ' ' || chr(13)), '')) AS f
  FROM feed_line WHERE starts_with(file_name, 'pickup_trans_') AND line_no > 1
), typed AS (
  SELECT file_name, f,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS pos_trans_id,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS store_id
  FROM trimmed
), judged AS (
  SELECT *, len(f) > 2 OR (f[1] IS NOT NULL AND pos_trans_id IS NULL) OR (f[2] IS NOT NULL AND store_id IS NULL) AS rejected
  FROM typed
), exported AS (
  SELECT DISTINCT pos_trans_id, store_id FROM judged
  WHERE NOT rejected AND pos_trans_id IS NOT NULL AND store_id IS NOT NULL
    AND file_name NOT IN (SELECT file_name FROM judged WHERE rejected GROUP BY file_name HAVING count(*) >= 10)
), tills AS (
  SELECT DISTINCT pos_trans_id, store_id FROM pos_line WHERE resv_pickup_no IS NOT NULL
)
SELECT coalesce(e.pos_trans_id, t.pos_trans_id) AS pos_trans_id, coalesce(e.store_id, t.store_id) AS store_id,
  e.pos_trans_id IS NOT NULL AS exported, t.pos_trans_id IS NOT NULL AS at_till
FROM exported e FULL JOIN tills t ON e.pos_trans_id = t.pos_trans_id AND e.store_id = t.store_id
