-- DC stock value of video-game items per buying vendor and cost on 2016-06-07.
SELECT i.buy_vendor_id, v.name, i.cost,
       coalesce(sum(CASE WHEN i.availability LIKE 'DELETED%' AND i.returnable = 2 THEN si.on_hand * i.cost END), 0) AS del_nonrtn_inv,
       coalesce(sum(CASE WHEN i.availability LIKE 'NOT AVAILABLE%' AND i.returnable = 2 THEN si.on_hand * i.cost END), 0) AS nonrtn_notavl_inv,
       coalesce(sum(CASE WHEN i.availability LIKE 'AVAILABLE%' THEN si.on_hand * i.cost END), 0) AS curr_avl_inv
FROM stock_interval si
JOIN merch_item i ON i.item_id = si.item_id
JOIN store_location l ON l.store_id = si.store_id
LEFT JOIN merch_vendor v ON v.vendor_id = i.buy_vendor_id
WHERE si.inv_start_date <= DATE '2016-06-07' AND si.inv_end_date >= DATE '2016-06-07'
  AND i.grp_dept_id = 3 AND l.loc_type = 'DC'
GROUP BY i.buy_vendor_id, v.name, i.cost
