-- Ordered and received units per vendor on PO lines ordered 2015-06-08 .. 2016-06-07, without cancelled orders and
-- cancelled or deleted lines; a pre-priced item's line counts in full once anything was received.
WITH line AS (
  SELECT p.vendor_id, p.po_qty,
         CASE WHEN i.status = 'PP' AND p.recv_qty <> 0 THEN p.po_qty ELSE p.recv_qty END AS received
  FROM po_line p LEFT JOIN merch_item i ON i.item_id = p.item_id
  WHERE p.po_dt > DATE '2015-06-07' AND p.po_dt <= DATE '2016-06-07'
    AND trim(p.po_stat_id) NOT IN ('CAN', 'DEL') AND coalesce(trim(p.po_hdr_stat_id), '') <> 'CAN'
)
SELECT l.vendor_id, v.name, count(*) AS lines, sum(l.po_qty) AS ordered_units, sum(l.received) AS received_units,
       CASE WHEN sum(l.po_qty) > 0 THEN CAST(sum(l.received) AS DOUBLE) / sum(l.po_qty) END AS fill_rate
FROM line l LEFT JOIN merch_vendor v ON v.vendor_id = l.vendor_id
GROUP BY l.vendor_id, v.name
