WITH sales AS (
  SELECT item_id, sum(qty_sold) AS qty_sold, sum(net_sales_amt + coup_amt) AS revenue, count(DISTINCT (pos_trans_id, store_id)) AS baskets
  FROM pos_line WHERE is_ovrng = 'N' AND bus_date > DATE '2015-06-07' AND bus_date <= DATE '2016-06-07' GROUP BY item_id
), stock AS (
  SELECT s.item_id, sum(s.on_hand) FILTER (l.loc_type = 'STORE') AS store_stock, sum(s.on_hand) FILTER (l.loc_type = 'DC') AS dc_stock
  FROM stock_interval s JOIN store_location l ON l.store_id = s.store_id
  WHERE s.inv_start_date <= DATE '2016-06-07' AND s.inv_end_date >= DATE '2016-06-07' GROUP BY s.item_id
), orders AS (
  SELECT item_id, sum(expd_recv_qty) AS on_order FROM po_line
  WHERE expd_recv_qty > 0 AND po_hdr_stat_id NOT IN ('CLS', 'CAN') AND trim(po_stat_id) NOT IN ('CLS', 'CAN', 'DEL', 'NOF') GROUP BY item_id
)
SELECT i.item_id, i.title, i.artist_lname, i.artist_fname, i.upc, i.ean, i.isbn, i.status, i.availability, i.returnable, i.street_date, i.cost,
  v.name AS vendor_name, h.prod_dept_descr, h.prod_cat1_descr, h.prod_cat2_descr,
  CAST(coalesce(p.qty_sold, 0) AS BIGINT) AS qty_sold, coalesce(p.revenue, 0) AS revenue, coalesce(p.baskets, 0) AS baskets,
  CAST(coalesce(s.store_stock, 0) AS BIGINT) AS store_stock, CAST(coalesce(s.dc_stock, 0) AS BIGINT) AS dc_stock,
  CAST(coalesce(o.on_order, 0) AS BIGINT) AS on_order
FROM merch_item i
LEFT JOIN merch_vendor v ON v.vendor_id = i.buy_vendor_id
LEFT JOIN merch_hierarchy h ON h.prod_cat2_key = i.prod_cat2_key AND h.prod_cat1_key = i.prod_cat1_key AND h.prod_code = i.prod_code
LEFT JOIN sales p ON p.item_id = i.item_id
LEFT JOIN stock s ON s.item_id = i.item_id
LEFT JOIN orders o ON o.item_id = i.item_id
