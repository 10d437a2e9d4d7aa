WITH receipts AS (
  SELECT DISTINCT ON (doc_no, doc_line) po_no, po_line_no, item_id, qty
  FROM stock_movement WHERE doc_type = 'RCV' AND po_no IS NOT NULL AND po_line_no IS NOT NULL
), orders AS (
  SELECT p.po_id, p.line_num, p.item_id,
    CAST(CASE WHEN i.status = 'PP' AND p.recv_qty <> 0 THEN p.po_qty ELSE p.recv_qty END AS BIGINT) AS booked_qty
  FROM po_line p LEFT JOIN merch_item i ON i.item_id = p.item_id
), compared AS (
  SELECT coalesce(o.po_id, r.po_no) AS po_id, coalesce(o.line_num, r.po_line_no) AS line_num,
    max(o.booked_qty) AS booked_qty, CAST(coalesce(sum(r.qty), 0) AS BIGINT) AS documented_qty,
    CAST(coalesce(sum(r.qty) FILTER (r.item_id <> o.item_id), 0) AS BIGINT) AS other_item_qty,
    count(o.po_id) AS orders, count(r.po_no) AS receipts
  FROM orders o FULL JOIN receipts r ON r.po_no = o.po_id AND r.po_line_no = o.line_num
  GROUP BY 1, 2
)
SELECT po_id, line_num, booked_qty, documented_qty, other_item_qty,
  CASE WHEN orders = 0 THEN 'no_order' WHEN documented_qty = booked_qty THEN 'match' WHEN receipts = 0 THEN 'no_document'
       WHEN documented_qty > booked_qty THEN 'over' ELSE 'under' END AS status
FROM compared
