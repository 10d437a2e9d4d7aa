-- The older price-floor report: price rows joined to price rows spread by barcode entry, stock per row.
WITH prices AS (
  SELECT m.* FROM map_price m JOIN merch_item i ON i.item_id = m.item_id WHERE i.buy_vendor_id = 10000
),
entries AS (
  SELECT p.item_id, CASE WHEN e.barcode_type_id = 4 THEN e.barcode END AS item_number
  FROM prices p JOIN (SELECT item_id, unnest(barcodes) AS e FROM merch_item) b ON b.item_id = p.item_id
),
rows AS (SELECT p.item_id, p.sdate, p.min_prc FROM prices p),
stock_rows AS (
  SELECT r.item_id, si.store_id, si.on_hand
  FROM rows r JOIN stock_interval si ON si.item_id = r.item_id
  WHERE si.inv_start_date <= DATE '2016-06-07' AND si.inv_end_date >= DATE '2016-06-07'
),
stock AS (
  SELECT item_id,
         sum(CASE WHEN store_id NOT IN (7000, 7100, 7200, 7700, 9000) THEN on_hand END) AS st_oh,
         sum(CASE WHEN store_id IN (7000, 7100, 7200, 7700, 9000) THEN on_hand END) AS dc_oh
  FROM stock_rows GROUP BY item_id
)
SELECT r.item_id, e.item_number, r.sdate, r.min_prc, s.st_oh, s.dc_oh
FROM rows r
JOIN entries e ON e.item_id = r.item_id
LEFT JOIN stock s ON s.item_id = r.item_id
