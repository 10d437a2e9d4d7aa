-- Till lines identical in every column that occur more than once.
SELECT pos_trans_id, store_id, item_id, bus_date, load_ts, count(*) AS copies
FROM pos_line
GROUP BY pos_trans_id, store_id, item_id, bus_date, qty_sold, net_sales_amt, coup_amt, net_cost,
         mkt_plc_id, is_ovrng, is_goshp_id, resv_pickup_no, load_ts
HAVING count(*) > 1
