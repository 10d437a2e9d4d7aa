-- Open purchase-order lines to open locations on 2016-06-07.
WITH cd AS (SELECT prod_code, max(prod_dept_id) AS dept FROM merch_hierarchy GROUP BY prod_code),
ol AS (
  SELECT p.*, i.status, i.street_date, i.prod_code, i.title, i.prod_dept_id AS item_dept,
         i.prod_cat1_key, i.prod_cat2_key, cd.dept,
         CASE WHEN i.status = 'PP' AND p.recv_qty <> 0 THEN p.po_qty ELSE p.recv_qty END AS recv_qty_adj
  FROM po_line p
  JOIN merch_item i ON i.item_id = p.item_id
  JOIN cd ON cd.prod_code = i.prod_code
  WHERE p.po_hdr_stat_id NOT IN ('CLS', 'CAN')
    AND trim(p.po_stat_id) NOT IN ('CLS', 'CAN', 'DEL', 'NOF')
    AND p.expd_recv_qty > 0
    AND p.vendor_id NOT IN (10577, 2500)
    AND cd.dept NOT IN (-2, -1, 9, 89, 191, 102, 9999)
    AND p.shipto_id IN (SELECT store_id FROM store_location
                        WHERE close_date IS NULL OR close_date > DATE '2016-06-07')
),
aged AS (
  SELECT *,
         coalesce(street_date < DATE '2016-06-07' AND expd_ship_dt < DATE '2016-06-07'
                  AND po_dt < DATE '2016-05-24', false) AS overdue,
         DATE '2016-06-07' - po_dt AS age_days
  FROM ol
),
lim AS (
  SELECT CASE file_name WHEN 'po_age_by_code.csv' THEN 'code' ELSE 'dept' END AS kind,
         TRY_CAST(regexp_extract(s, '^([+-]?[0-9]+),([+-]?[0-9]+)$', 1) AS SMALLINT) AS k,
         TRY_CAST(regexp_extract(s, '^([+-]?[0-9]+),([+-]?[0-9]+)$', 2) AS SMALLINT) AS d
  FROM (SELECT file_name, regexp_replace(line, '^[ \r]+|[ \r]+$', '', 'g') AS s FROM upload_line
        WHERE file_name IN ('po_age_by_code.csv', 'po_age_by_dept.csv'))
  WHERE regexp_full_match(s, '[+-]?[0-9]+,[+-]?[0-9]+')
),
codelim AS (SELECT k, min(d) AS d FROM lim WHERE kind = 'code' AND k IS NOT NULL AND d IS NOT NULL GROUP BY k),
deptlim AS (SELECT k, min(d) AS d FROM lim WHERE kind = 'dept' AND k IS NOT NULL AND d IS NOT NULL GROUP BY k),
flags AS (
  SELECT a.*,
         coalesce(a.overdue AND a.age_days >= c.d, false) AS by_code,
         (a.dept = 105 AND a.po_dt <= DATE '2012-01-01') AS old_dept,
         coalesce(a.overdue AND a.age_days >= dl.d, false) AS by_dept
  FROM aged a
  LEFT JOIN codelim c ON c.k = a.prod_code
  LEFT JOIN deptlim dl ON dl.k = a.dept
),
cand AS (SELECT * FROM flags WHERE by_code OR old_dept OR by_dept),
expected AS (
  SELECT *,
         CASE WHEN expd_ship_dt >= po_dt + 21 THEN expd_ship_dt
              WHEN street_date >= po_dt + 21 THEN street_date
              ELSE CAST(po_dt + 21 AS DATE) END AS recv_date
  FROM flags WHERE overdue AND NOT (by_code OR old_dept OR by_dept)
)
SELECT po_id, line_num, item_id, po_dt, po_type_id, shipto_id, vendor_id, po_qty, recv_qty_adj,
       expd_recv_qty, po_cost, expd_ship_dt
FROM ol
