WITH sold AS (
  SELECT p.store_id, p.item_id, CAST(sum(p.qty_sold) AS BIGINT) AS wk4_pos
  FROM pos_line p
  JOIN merch_item i ON i.item_id = p.item_id AND i.grp_dept_id NOT IN (13, -2, -1)
  JOIN store_location s ON s.store_id = p.store_id AND s.loc_type = 'STORE'
    AND (s.close_date IS NULL OR s.close_date > DATE '2016-06-07')
  WHERE p.bus_date BETWEEN DATE '2016-05-10' AND DATE '2016-06-07' AND p.is_ovrng = 'N' AND p.mkt_plc_id = 3
  GROUP BY 1, 2
), stock AS (
  SELECT store_id, item_id, greatest(CAST(sum(on_hand) AS BIGINT), 0) AS on_hand
  FROM stock_interval
  WHERE inv_start_date <= DATE '2016-06-07' AND inv_end_date >= DATE '2016-06-07'
  GROUP BY 1, 2
), short AS (
  SELECT s.store_id, s.item_id, s.wk4_pos, coalesce(k.on_hand, 0) AS store_stock,
    s.wk4_pos - coalesce(k.on_hand, 0) AS need, coalesce(d.on_hand, 0) AS supply
  FROM sold s
  LEFT JOIN stock k ON k.store_id = s.store_id AND k.item_id = s.item_id
  LEFT JOIN stock d ON d.store_id = 7100 AND d.item_id = s.item_id
  WHERE s.wk4_pos - coalesce(k.on_hand, 0) > 0
), served AS (
  SELECT *, CAST(sum(need) OVER (
      PARTITION BY item_id ORDER BY store_stock::DOUBLE / wk4_pos, need DESC, store_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) - need AS earlier
  FROM short
)
SELECT store_id, item_id, wk4_pos, store_stock, need,
  least(need, greatest(supply - earlier, 0)) AS allocated,
  need - least(need, greatest(supply - earlier, 0)) AS shortage
FROM served
