-- Returns to active outside vendors, 2015-06-08 .. 2016-06-07.
SELECT v.vendor_id, v.name, sum(m.qty) AS return_units, sum(m.qty * m.std_cost) AS return_cost
FROM stock_movement m
JOIN merch_vendor v ON v.vendor_id = m.shipto
WHERE m.doc_type = 'RTN'
  AND m.doc_date > DATE '2015-06-07' AND m.doc_date <= DATE '2016-06-07'
  AND v.vend_type_id = 1 AND v.inactv_date IS NULL AND v.name NOT LIKE '%HALVERSTONE%'
GROUP BY v.vendor_id, v.name
