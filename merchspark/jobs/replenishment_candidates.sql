-- Store and music-item pairs with under four weeks of cover on 2016-06-07.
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
item_cover AS (
  SELECT item_id, sum(st_inv) AS s, sum(avg_wk_pos) AS w FROM pairs GROUP BY item_id
),
wos AS (
  SELECT p.store_id, p.item_id, p.wk4_pos, p.st_inv,
         CASE WHEN p.avg_wk_pos > 0 THEN p.st_inv / p.avg_wk_pos END AS wos,
         CASE WHEN c.w > 0 THEN c.s / c.w END AS title_wos
  FROM pairs p JOIN item_cover c ON c.item_id = p.item_id
)
SELECT * FROM wos WHERE wos < 4
