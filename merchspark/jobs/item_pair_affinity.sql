WITH bought AS (
  SELECT DISTINCT p.pos_trans_id, p.store_id, p.item_id
  FROM pos_line p
  WHERE p.bus_date > DATE '2015-06-07' AND p.bus_date <= DATE '2016-06-07'
    AND p.qty_sold > 0 AND p.is_ovrng = 'N' AND p.is_goshp_id = 0
    AND p.item_id IN (SELECT item_id FROM merch_item WHERE grp_dept_id NOT IN (-2, -1, 13))
    AND p.store_id IN (SELECT store_id FROM store_location WHERE store_grp_all_id = 1000 AND comp_flg = 'G' AND comp_type = 1)
    AND p.store_id <> 9000 AND p.store_id NOT BETWEEN 9303 AND 9346
), reach AS (
  SELECT item_id, count(*) AS baskets FROM bought GROUP BY item_id
), total AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT pos_trans_id, store_id FROM bought)
), pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_baskets
  FROM bought a JOIN bought b
    ON a.pos_trans_id = b.pos_trans_id AND a.store_id = b.store_id AND a.item_id < b.item_id
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.item_a, p.item_b, p.pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
  p.pair_baskets::DOUBLE / a.baskets AS confidence_ab,
  p.pair_baskets::DOUBLE / b.baskets AS confidence_ba,
  p.pair_baskets::DOUBLE * t.n / (a.baskets::DOUBLE * b.baskets) AS lift
FROM pairs p JOIN reach a ON a.item_id = p.item_a JOIN reach b ON b.item_id = p.item_b CROSS JOIN total t
