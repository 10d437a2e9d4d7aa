-- Price rows of vendor 10000's items.
SELECT m.item_id, m.sdate, m.edate, m.min_prc, m.actv
FROM map_price m WHERE m.item_id IN (SELECT item_id FROM merch_item WHERE buy_vendor_id = 10000)
