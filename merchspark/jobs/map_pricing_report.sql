-- Price floors of vendor 10000's barcoded items with attributes and stock on 2016-06-07.
WITH stock AS (
  SELECT item_id,
         sum(CASE WHEN store_id NOT IN (7000, 7100, 7200, 7700, 9000) THEN on_hand END) AS st_oh,
         sum(CASE WHEN store_id IN (7000, 7100, 7200, 7700, 9000) THEN on_hand END) AS dc_oh
  FROM stock_interval
  WHERE inv_start_date <= DATE '2016-06-07' AND inv_end_date >= DATE '2016-06-07'
  GROUP BY item_id
),
num AS (
  SELECT item_id, max(CASE WHEN e.barcode_type_id = 4 THEN e.barcode END) AS item_number
  FROM (SELECT item_id, unnest(barcodes) AS e FROM merch_item) GROUP BY item_id
)
SELECT m.item_id, i.upc, n.item_number, i.artist_lname, i.title, i.status, i.availability,
       m.sdate, m.edate, m.min_prc, m.actv, s.st_oh, s.dc_oh
FROM map_price m
JOIN merch_item i ON i.item_id = m.item_id
JOIN num n ON n.item_id = m.item_id
LEFT JOIN stock s ON s.item_id = m.item_id
WHERE i.buy_vendor_id = 10000
