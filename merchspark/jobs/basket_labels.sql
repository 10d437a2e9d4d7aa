-- Label and reservation flag of each basket of 2016-06-06.
WITH bl AS (
  SELECT p.pos_trans_id, p.store_id, p.net_sales_amt, p.coup_amt, p.net_cost, p.resv_pickup_no,
         CASE WHEN i.title LIKE '%AURORA%RISING%' AND i.street_date = DATE '2016-06-06'
                   AND i.prod_dept_id NOT IN (98, 3, 100) THEN 1
              WHEN i.title LIKE '%IRONWOOD%' AND i.street_date = DATE '2016-06-06'
                   AND i.prod_dept_id NOT IN (98, 3, 100) THEN 2
              ELSE 3 END AS r
  FROM pos_line p
  JOIN merch_item i ON i.item_id = p.item_id
  JOIN store_location s ON s.store_id = p.store_id
  WHERE p.bus_date = DATE '2016-06-06' AND p.is_ovrng = 'N'
    AND i.grp_dept_id NOT IN (-2, -1, 13)
    AND s.store_grp_all_id = 1000 AND s.comp_flg = 'G' AND s.comp_type = 1
    AND p.is_goshp_id = 0 AND p.store_id <> 9000 AND p.store_id NOT BETWEEN 9303 AND 9346
),
bv AS (
  SELECT pos_trans_id, store_id,
         CASE min(r) WHEN 1 THEN 'Aurora' WHEN 2 THEN 'Ironwood' ELSE 'ZOther' END AS title_type,
         CASE WHEN count(resv_pickup_no) > 0 THEN 'Reservation' ELSE 'Non Reservation' END AS reservation_flag,
         count(*) AS lines,
         sum(net_sales_amt + coup_amt) AS revenue,
         sum(net_sales_amt + coup_amt - net_cost) AS margin_dlr
  FROM bl GROUP BY pos_trans_id, store_id
)
SELECT pos_trans_id, store_id, title_type, reservation_flag FROM bv
