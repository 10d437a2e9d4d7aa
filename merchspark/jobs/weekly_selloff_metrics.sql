-- Sell-off measures of every item sold in the week before 2016-06-07.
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
),
opening AS (
  SELECT item_id, sum(on_hand) AS opening_units FROM store_rows
  WHERE inv_start_date <= DATE '2016-05-29' AND inv_end_date >= DATE '2016-05-29'
  GROUP BY item_id
),
curr AS (
  SELECT item_id, count(DISTINCT store_id) AS stores_in_stock,
         avg(CAST(tg_prc AS DOUBLE)) AS avg_retail, sum(on_hand) AS current_units
  FROM store_rows
  WHERE inv_start_date <= DATE '2016-06-07' AND inv_end_date >= DATE '2016-06-07'
  GROUP BY item_id
),
dc AS (
  SELECT item_id, sum(on_hand) AS dc_on_hand FROM stock_interval
  WHERE store_id = 7100 AND (on_hand > 0 OR on_order > 0)
    AND inv_start_date <= DATE '2016-06-07' AND inv_end_date >= DATE '2016-06-07'
  GROUP BY item_id
),
rcv AS (
  SELECT item_id, sum(qty) AS receipt_units FROM stock_movement
  WHERE doc_type = 'RCV' AND doc_date BETWEEN DATE '2016-05-29' AND DATE '2016-06-04'
    AND store_id > 9348
  GROUP BY item_id
),
base AS (
  SELECT s.item_id, s.revenue, s.margin_dlr, s.store_units, s.online_units, s.selling_stores,
         s.store_units + s.online_units AS total_units,
         coalesce(o.opening_units, 0) AS opening_units,
         coalesce(r.receipt_units, 0) AS receipt_units,
         coalesce(c.current_units, 0) AS current_units,
         c.stores_in_stock, c.avg_retail,
         coalesce(d.dc_on_hand, 0) AS dc_on_hand
  FROM sold s
  LEFT JOIN opening o ON o.item_id = s.item_id
  LEFT JOIN curr c ON c.item_id = s.item_id
  LEFT JOIN dc d ON d.item_id = s.item_id
  LEFT JOIN rcv r ON r.item_id = s.item_id
),
metrics AS (
  SELECT *,
         CASE WHEN revenue = 0 THEN 0.0
              ELSE CAST(margin_dlr AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct,
         CAST(store_units AS DOUBLE) / CAST(selling_stores AS DOUBLE) AS avg_units_per_store,
         CASE WHEN total_units = 0 THEN NULL
              ELSE CAST(current_units + dc_on_hand AS DOUBLE) / CAST(total_units AS DOUBLE) END AS wos,
         CASE WHEN opening_units + receipt_units = 0 THEN 0.0
              ELSE CAST(total_units AS DOUBLE) / CAST(opening_units + receipt_units AS DOUBLE) END AS sell_off_pct
  FROM base
)
SELECT item_id, revenue, margin_pct, total_units, avg_units_per_store, opening_units,
       receipt_units, current_units, dc_on_hand, wos, sell_off_pct
FROM metrics
