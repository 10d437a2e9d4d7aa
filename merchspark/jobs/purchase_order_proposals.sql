WITH sold AS (
  SELECT item_id, sum(qty_sold) AS units FROM pos_line
  WHERE is_ovrng = 'N' AND bus_date BETWEEN DATE '2016-05-10' AND DATE '2016-06-07' GROUP BY item_id
), held AS (
  SELECT item_id, sum(on_hand) AS units FROM stock_interval
  WHERE inv_start_date <= DATE '2016-06-07' AND inv_end_date >= DATE '2016-06-07' GROUP BY item_id
), orders AS (
  SELECT item_id, sum(expd_recv_qty) AS units FROM po_line
  WHERE expd_recv_qty > 0 AND po_hdr_stat_id NOT IN ('CLS', 'CAN') AND trim(po_stat_id) NOT IN ('CLS', 'CAN', 'DEL', 'NOF') GROUP BY item_id
), figures AS (
  SELECT i.item_id, i.buy_vendor_id AS vendor_id, i.cost, CAST(coalesce(p.units, 0) AS BIGINT) AS wk4_pos,
    CAST(greatest(coalesce(h.units, 0), 0) AS BIGINT) AS stock, CAST(coalesce(o.units, 0) AS BIGINT) AS on_order
  FROM merch_item i
  LEFT JOIN sold p ON p.item_id = i.item_id
  LEFT JOIN held h ON h.item_id = i.item_id
  LEFT JOIN orders o ON o.item_id = i.item_id
  WHERE i.status = 'P' AND i.availability LIKE 'AVAILABLE%' AND i.grp_dept_id NOT IN (13, -2, -1)
    AND NOT EXISTS (
      SELECT 1 FROM no_reorder_period n
      WHERE n.item_id = i.item_id AND n.sdate <= DATE '2016-06-07' AND coalesce(n.edate, DATE '9999-12-31') >= DATE '2016-06-07'
    )
)
SELECT item_id, vendor_id, wk4_pos, stock, on_order, wk4_pos - stock - on_order AS order_qty,
  CAST((wk4_pos - stock - on_order) * cost AS DECIMAL(38,2)) AS order_value
FROM figures WHERE wk4_pos - stock - on_order > 0
