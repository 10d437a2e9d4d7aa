-- On hand on 2016-06-07 per item, store and DC totals.
WITH stock AS (
  SELECT item_id,
         sum(CASE WHEN store_id NOT IN (7000, 7100, 7200, 7700, 9000) THEN on_hand END) AS st_oh,
         sum(CASE WHEN store_id IN (7000, 7100, 7200, 7700, 9000) THEN on_hand END) AS dc_oh
  FROM stock_interval
  WHERE inv_start_date <= DATE '2016-06-07' AND inv_end_date >= DATE '2016-06-07'
  GROUP BY item_id
)
SELECT * FROM stock
