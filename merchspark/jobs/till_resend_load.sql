WITH fields AS (
  SELECT line_id, string_split(line, ',') AS f
  FROM feed_line WHERE starts_with(file_name, 'till_resend_')
), trimmed AS (
  SELECT line_id, len(f) AS n, list_transform(f, lambda x: trim(x, ' ' || chr(13))) AS f FROM fields
), typed AS (
  SELECT line_id,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS pos_trans_id,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS store_id,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(f[4], '[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(f[4], '/', '-') AS DATE)
         WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_cast(f[4][7:10] || '-' || f[4][1:2] || '-' || f[4][4:5] AS DATE) END AS bus_date,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS qty_sold,
    CASE WHEN regexp_full_match(f[6], '-?[0-9]+(\.[0-9]{1,2})?') THEN try_cast(f[6] AS DECIMAL(18,2)) END AS net_sales_amt,
    n
  FROM trimmed
), judged AS (
  SELECT *, n = 6 AND pos_trans_id IS NOT NULL AND store_id IS NOT NULL AND item_id IS NOT NULL AND bus_date IS NOT NULL
    AND qty_sold IS NOT NULL AND net_sales_amt IS NOT NULL AS good
  FROM typed
)
SELECT line_id,
  CASE WHEN NOT good THEN 'malformed'
       WHEN item_id NOT IN (SELECT item_id FROM merch_item) THEN 'unknown_item'
       WHEN store_id NOT IN (SELECT store_id FROM store_location) THEN 'unknown_store'
       WHEN EXISTS (SELECT 1 FROM pos_line p WHERE p.pos_trans_id = j.pos_trans_id AND p.store_id = j.store_id AND p.bus_date = j.bus_date) THEN 'loaded'
       ELSE 'new' END AS status,
  CASE WHEN good THEN pos_trans_id END AS pos_trans_id, CASE WHEN good THEN store_id END AS store_id,
  CASE WHEN good THEN item_id END AS item_id, CASE WHEN good THEN bus_date END AS bus_date,
  CASE WHEN good THEN qty_sold END AS qty_sold, CASE WHEN good THEN net_sales_amt END AS net_sales_amt
FROM judged j
