-- The older weeks-of-supply list: sales over stock, each pair twice, below four.
WITH stock AS (
  SELECT si.store_id, si.item_id, sum(si.on_hand) AS st_inv
  FROM stock_interval si JOIN merch_item i ON i.item_id = si.item_id
  WHERE si.inv_start_date <= DATE '2016-06-07' AND si.inv_end_date >= DATE '2016-06-07'
    AND i.grp_dept_id = 20
  GROUP BY si.store_id, si.item_id
  HAVING sum(si.on_hand) > 0
),
sales AS (
  SELECT p.store_id, p.item_id, sum(p.qty_sold) AS wk4_pos
  FROM pos_line p JOIN merch_item i ON i.item_id = p.item_id
  WHERE p.bus_date BETWEEN DATE '2016-05-10' AND DATE '2016-06-07'
    AND p.is_ovrng = 'N' AND p.mkt_plc_id = 3
    AND i.grp_dept_id = 20 AND i.grp_dept_id NOT IN (13, -2, -1)
  GROUP BY p.store_id, p.item_id
),
pairs AS (
  SELECT s.store_id, s.item_id, s.st_inv, v.wk4_pos, CAST(v.wk4_pos AS DOUBLE) / 4 AS avg_wk_pos
  FROM stock s JOIN sales v ON v.store_id = s.store_id AND v.item_id = s.item_id
),
doubled AS (
  SELECT store_id, item_id, wk4_pos, st_inv FROM pairs
  UNION ALL
  SELECT store_id, item_id, wk4_pos, st_inv FROM pairs
),
w AS (
  SELECT store_id, item_id, wk4_pos, CAST(wk4_pos AS DOUBLE) / 2 AS avg_wk_pos, st_inv,
         CAST(wk4_pos AS DOUBLE) / st_inv AS wos
  FROM doubled
),
t AS (SELECT *, sum(wos) OVER (PARTITION BY item_id) AS title_wos FROM w)
SELECT * FROM t WHERE wos < 4
