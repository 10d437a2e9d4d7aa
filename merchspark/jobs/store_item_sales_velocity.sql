-- In-store units of music items over 2016-05-10 .. 2016-06-07 per store and item.
SELECT p.store_id, p.item_id, sum(p.qty_sold) AS wk4_pos, CAST(sum(p.qty_sold) AS DOUBLE) / 4 AS avg_wk_pos
FROM pos_line p JOIN merch_item i ON i.item_id = p.item_id
WHERE p.bus_date BETWEEN DATE '2016-05-10' AND DATE '2016-06-07'
  AND p.is_ovrng = 'N' AND p.mkt_plc_id = 3
  AND i.grp_dept_id = 20 AND i.grp_dept_id NOT IN (13, -2, -1)
GROUP BY p.store_id, p.item_id
