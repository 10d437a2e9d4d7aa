-- Stock per location and item on 2016-06-07.
SELECT store_id, item_id, sum(on_hand) AS on_hand, sum(on_order) AS on_order,
       sum(inv_value) AS inv_value, count(*) AS rows
FROM stock_interval
WHERE inv_start_date <= DATE '2016-06-07' AND inv_end_date >= DATE '2016-06-07'
GROUP BY store_id, item_id
