-- DC stock of video-game items per listed vendor and manufacturer on 2016-06-07.
SELECT i.buy_vendor_id, i.mfr_id, sum(si.inv_value) AS dc_inv
FROM stock_interval si
JOIN merch_item i ON i.item_id = si.item_id
JOIN store_location l ON l.store_id = si.store_id
WHERE si.inv_start_date <= DATE '2016-06-07' AND si.inv_end_date >= DATE '2016-06-07'
  AND i.grp_dept_id = 3 AND l.loc_type = 'DC'
  AND i.buy_vendor_id IN (10000, 2500, 10577, 10013, 10026, 10039)
GROUP BY i.buy_vendor_id, i.mfr_id
