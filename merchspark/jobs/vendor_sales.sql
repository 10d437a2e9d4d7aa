-- Revenue and COGS per buying vendor, 2015-06-08 .. 2016-06-07.
WITH sales AS (
  SELECT i.buy_vendor_id, i.mfr_id, p.net_sales_amt + p.coup_amt AS rev, p.net_cost
  FROM pos_line p JOIN merch_item i ON i.item_id = p.item_id
  WHERE p.bus_date > DATE '2015-06-07' AND p.bus_date <= DATE '2016-06-07'
    AND p.store_id >= 9401 AND p.is_ovrng = 'N' AND i.grp_dept_id NOT IN (13, -2, -1)
)
SELECT s.buy_vendor_id, v.name, sum(s.rev) AS revenue, sum(s.net_cost) AS cogs
FROM sales s LEFT JOIN merch_vendor v ON v.vendor_id = s.buy_vendor_id
GROUP BY s.buy_vendor_id, v.name
