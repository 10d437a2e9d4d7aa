-- Stock rows whose interval overlaps another row of the same location and item.
WITH r AS (
  SELECT row_number() OVER () AS rid, store_id, item_id, inv_start_date, on_hand,
         coalesce(inv_end_date, DATE '9999-12-31') AS e
  FROM stock_interval
),
hit AS (
  SELECT DISTINCT a.store_id, a.item_id, a.inv_start_date
  FROM r a JOIN r b
    ON a.store_id = b.store_id AND a.item_id = b.item_id AND a.rid <> b.rid
   AND a.inv_start_date <= b.e AND b.inv_start_date <= a.e
)
SELECT s.store_id, s.item_id, s.inv_start_date, count(*) AS rows, count(DISTINCT s.on_hand) AS distinct_on_hand
FROM stock_interval s
JOIN hit h ON h.store_id = s.store_id AND h.item_id = s.item_id AND h.inv_start_date = s.inv_start_date
GROUP BY s.store_id, s.item_id, s.inv_start_date
