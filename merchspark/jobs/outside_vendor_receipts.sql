-- Receipts 2015-06-08 .. 2016-06-07 from outside vendors per PO line with a new-release flag.
SELECT m.shipto, m.shipfrom, m.vendor_id, trim(v.name) AS vendor_name, h.prod_dept_id, m.po_no, m.po_line_no,
       CASE WHEN i.street_date >= m.doc_date THEN 'NR' ELSE ' Not NR' END AS nr_flag,
       m.doc_date, sum(m.qty * m.std_cost) AS amt
FROM stock_movement m
JOIN merch_item i ON i.item_id = m.item_id
JOIN merch_hierarchy h ON h.prod_cat2_key = i.prod_cat2_key AND h.prod_cat1_key = i.prod_cat1_key
                      AND h.prod_code = i.prod_code
JOIN merch_vendor v ON v.vendor_id = m.vendor_id
WHERE m.doc_type = 'RCV'
  AND m.doc_date BETWEEN DATE '2015-06-08' AND DATE '2016-06-07'
  AND m.store_id NOT IN (7200, 7300, 7400, 7500, 7600, 9347)
  AND m.item_class IN (10, 11, 20)
  AND ((v.vend_subtype_id NOT LIKE '%TRADE%' AND v.vend_subtype_id <> 'STORE') OR v.name LIKE '%CROSSDOCK%')
GROUP BY ALL
