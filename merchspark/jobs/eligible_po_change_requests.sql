-- Buyer change requests that may be applied.
WITH f AS (
  SELECT line_no, string_split(line, ',') AS f FROM upload_line WHERE file_name = 'po_change_requests.csv'
),
typed AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS po_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS line_num,
         rtrim(f[3]) AS po_stat_id,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS expd_recv_qty,
         len(f) = 4 AND length(f[3]) <= 5 AS ok_shape
  FROM f
),
valid AS (
  SELECT * FROM typed
  WHERE ok_shape AND po_id IS NOT NULL AND line_num IS NOT NULL AND expd_recv_qty IS NOT NULL
),
req AS (
  SELECT min(line_no) AS line_no, po_id, line_num, po_stat_id, expd_recv_qty
  FROM valid GROUP BY po_id, line_num, po_stat_id, expd_recv_qty
),
req_status AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY po_id, line_num) > 1 THEN 'conflict' ELSE 'ok' END AS status
  FROM req
),
eligible AS (
  SELECT r.po_id, r.line_num, r.po_stat_id, r.expd_recv_qty FROM req_status r
  WHERE r.status = 'ok' AND EXISTS (
    SELECT 1 FROM po_line p WHERE p.po_id = r.po_id AND p.line_num = r.line_num
      AND p.expd_recv_qty >= 0 AND trim(p.po_stat_id) <> 'CAN')
)
SELECT * FROM eligible
