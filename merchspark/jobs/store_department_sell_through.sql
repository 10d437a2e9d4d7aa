-- In-store sell-through of the week 2016-05-29 .. 2016-06-04 per store and department:
-- units sold over opening stock (positive on hand on 2016-05-29) plus the week's receipts.
WITH facts AS (
  SELECT store_id, item_id, CAST(qty_sold AS BIGINT) AS units_sold,
         CAST(0 AS BIGINT) AS opening_units, CAST(0 AS BIGINT) AS receipt_units
  FROM pos_line
  WHERE is_ovrng = 'N' AND mkt_plc_id = 3
    AND bus_date BETWEEN DATE '2016-05-29' AND DATE '2016-06-04'
  UNION ALL
  SELECT store_id, item_id, 0, on_hand, 0
  FROM stock_interval
  WHERE inv_start_date <= DATE '2016-05-29' AND inv_end_date >= DATE '2016-05-29' AND on_hand > 0
  UNION ALL
  SELECT store_id, item_id, 0, 0, qty
  FROM stock_movement
  WHERE doc_type = 'RCV' AND doc_date BETWEEN DATE '2016-05-29' AND DATE '2016-06-04'
)
SELECT f.store_id,
       i.prod_dept_id,
       DATE '2016-05-29' AS week_start,
       sum(f.units_sold) AS units_sold,
       sum(f.opening_units) AS opening_units,
       sum(f.receipt_units) AS receipt_units,
       CASE WHEN sum(f.opening_units) + sum(f.receipt_units) > 0
            THEN sum(f.units_sold) / (sum(f.opening_units) + sum(f.receipt_units)) END AS sell_through
FROM facts f
JOIN merch_item i ON i.item_id = f.item_id
JOIN store_location s ON s.store_id = f.store_id
WHERE s.loc_type = 'STORE'
  AND i.grp_dept_id NOT IN (-2, -1, 13)
GROUP BY f.store_id, i.prod_dept_id
