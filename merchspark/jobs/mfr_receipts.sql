-- Receipt value of video-game items per listed vendor and manufacturer.
WITH rcv AS (
  SELECT m.vendor_id, i.mfr_id, i.grp_dept_id, m.qty * m.std_cost AS val
  FROM stock_movement m
  JOIN merch_item i ON i.item_id = m.item_id
  JOIN merch_vendor bv ON bv.vendor_id = i.buy_vendor_id
  WHERE m.doc_type = 'RCV'
    AND m.doc_date > DATE '2015-06-07' AND m.doc_date <= DATE '2016-06-07'
    AND m.vendor_id IS NOT NULL
    AND bv.vend_subtype_id IS NOT NULL
    AND bv.vend_subtype_id NOT LIKE '%TRADE%' AND bv.vend_subtype_id NOT LIKE '%STORE%'
)
SELECT vendor_id, mfr_id, sum(val) AS receipt_value
FROM rcv
WHERE grp_dept_id = 3 AND vendor_id IN (10000, 2500, 10577, 10013, 10026, 10039)
GROUP BY vendor_id, mfr_id
