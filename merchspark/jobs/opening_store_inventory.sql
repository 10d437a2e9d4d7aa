-- Store stock on the week's first day (2016-05-29) of items sold that week.
WITH sold AS (
  SELECT p.item_id,
         sum(p.net_sales_amt + p.coup_amt) AS revenue,
         sum(p.net_sales_amt + p.coup_amt - p.net_cost) AS margin_dlr,
         sum(p.qty_sold) AS qty_sold,
         coalesce(sum(CASE WHEN p.mkt_plc_id = 3 THEN p.qty_sold END), 0) AS store_units,
         coalesce(sum(CASE WHEN p.mkt_plc_id <> 3 THEN p.qty_sold END), 0) AS online_units,
         count(DISTINCT p.store_id) AS selling_stores
  FROM pos_line p
  JOIN merch_item i ON i.item_id = p.item_id
  JOIN store_location s ON s.store_id = p.store_id
  WHERE p.is_ovrng = 'N'
    AND i.grp_dept_id NOT IN (-2, -1, 13)
    AND s.store_grp_all_id = 1000 AND s.comp_flg = 'G' AND s.comp_type = 1
    AND p.is_goshp_id IN (0, 1)
    AND p.store_id NOT BETWEEN 9303 AND 9346
    AND i.prod_dept_id IN (117, 6, 120, 106, 96, 108, 95, 111)
    AND p.bus_date BETWEEN DATE '2016-05-29' AND DATE '2016-06-04'
  GROUP BY p.item_id
  HAVING sum(p.qty_sold) > 0
),
store_rows AS (
  SELECT si.store_id, si.item_id, si.on_hand, si.tg_prc, i.cost,
         si.inv_start_date, si.inv_end_date
  FROM stock_interval si
  JOIN merch_item i ON i.item_id = si.item_id
  WHERE si.on_hand > 0
    AND si.store_id NOT BETWEEN 9303 AND 9346
    AND si.store_id NOT IN (SELECT store_id FROM store_location WHERE loc_type = 'DC')
    AND i.prod_dept_id NOT IN (107, -2, 9, 9999, 102, 101, -1, 89)
)
SELECT item_id, sum(on_hand) AS opening_units, sum(on_hand * cost) AS opening_ext_cost
FROM store_rows
WHERE inv_start_date <= DATE '2016-05-29' AND inv_end_date >= DATE '2016-05-29'
  AND item_id IN (SELECT item_id FROM sold)
GROUP BY item_id
