-- Markdown value per buying vendor, 2015-06-08 .. 2016-06-07.
SELECT i.buy_vendor_id, v.name, sum(m.qty * m.std_cost) AS writeoff_value
FROM stock_movement m
JOIN merch_item i ON i.item_id = m.item_id
LEFT JOIN merch_vendor v ON v.vendor_id = i.buy_vendor_id
WHERE m.doc_type = 'MKD'
  AND m.doc_date > DATE '2015-06-07' AND m.doc_date <= DATE '2016-06-07'
GROUP BY i.buy_vendor_id, v.name
