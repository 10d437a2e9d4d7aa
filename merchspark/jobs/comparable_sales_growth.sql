WITH lines AS (
  SELECT p.store_id, i.prod_dept_id, p.bus_date >= DATE '2016-05-08' AS now, p.qty_sold, p.net_sales_amt + p.coup_amt AS revenue
  FROM pos_line p
  JOIN merch_item i ON i.item_id = p.item_id AND i.grp_dept_id NOT IN (-2, -1, 13)
  JOIN store_location s ON s.store_id = p.store_id AND s.store_grp_all_id = 1000 AND s.comp_flg = 'G' AND s.comp_type = 1
    AND s.open_date <= DATE '2015-05-10' AND (s.close_date IS NULL OR s.close_date > DATE '2016-06-07')
  WHERE p.is_ovrng = 'N' AND p.is_goshp_id IN (0, 1) AND p.store_id NOT BETWEEN 9303 AND 9346
    AND (p.bus_date BETWEEN DATE '2016-05-08' AND DATE '2016-06-04' OR p.bus_date BETWEEN DATE '2015-05-10' AND DATE '2015-06-06')
), levels AS (
  SELECT 'store_department' AS level, store_id, prod_dept_id, now, qty_sold, revenue FROM lines
  UNION ALL SELECT 'store', store_id, NULL, now, qty_sold, revenue FROM lines
  UNION ALL SELECT 'department', NULL, prod_dept_id, now, qty_sold, revenue FROM lines
  UNION ALL SELECT 'chain', NULL, NULL, now, qty_sold, revenue FROM lines
), sums AS (
  SELECT level, store_id, prod_dept_id,
    CAST(coalesce(sum(qty_sold) FILTER (now), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(qty_sold) FILTER (NOT now), 0) AS BIGINT) AS units_last_year,
    coalesce(sum(revenue) FILTER (now), 0) AS revenue,
    coalesce(sum(revenue) FILTER (NOT now), 0) AS revenue_last_year
  FROM levels GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN revenue_last_year > 0 THEN revenue::DOUBLE / revenue_last_year::DOUBLE END AS revenue_ratio FROM sums
