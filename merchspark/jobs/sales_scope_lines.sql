-- Till lines of 2016-05-29 .. 2016-06-04 that count for merchandising reports (channel 40).
SELECT p.*, i.prod_dept_id, i.grp_dept_id
FROM pos_line p
JOIN merch_item i ON i.item_id = p.item_id
JOIN store_location s ON s.store_id = p.store_id
WHERE p.is_ovrng = 'N'
  AND i.grp_dept_id NOT IN (-2, -1, 13)
  AND s.store_grp_all_id = 1000 AND s.comp_flg = 'G' AND s.comp_type = 1
  AND p.is_goshp_id IN (0, 1)
  AND p.store_id NOT BETWEEN 9303 AND 9346
  AND p.bus_date BETWEEN DATE '2016-05-29' AND DATE '2016-06-04'
