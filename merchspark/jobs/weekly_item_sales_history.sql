-- The weekly item sales summary for the 52 weeks 2015-06-07 .. 2016-06-04.
SELECT CAST(p.bus_date - CAST(dayofweek(p.bus_date) AS INTEGER) AS DATE) AS week_start,
       p.item_id,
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
  AND p.bus_date BETWEEN DATE '2015-06-07' AND DATE '2016-06-04'
GROUP BY 1, 2
HAVING sum(p.qty_sold) > 0
