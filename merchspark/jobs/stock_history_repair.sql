WITH held AS (
  SELECT *, coalesce(inv_end_date, DATE '9999-12-31') AS last_day FROM stock_interval
  WHERE coalesce(inv_end_date, DATE '9999-12-31') >= inv_start_date
), cuts AS (
  SELECT store_id, item_id, inv_start_date AS day FROM held
  UNION SELECT store_id, item_id, CAST(last_day + INTERVAL 1 DAY AS DATE) FROM held
), pieces AS (
  SELECT *, lead(day) OVER (PARTITION BY store_id, item_id ORDER BY day) AS until FROM cuts
), newest AS (
  SELECT p.store_id, p.item_id, p.day, p.until, h.on_hand, h.on_order, h.tg_prc, h.inv_value
  FROM pieces p JOIN held h ON h.store_id = p.store_id AND h.item_id = p.item_id AND h.inv_start_date <= p.day AND h.last_day >= p.day
  QUALIFY row_number() OVER (
    PARTITION BY p.store_id, p.item_id, p.day
    ORDER BY h.inv_start_date DESC, h.on_hand DESC NULLS LAST, h.on_order DESC NULLS LAST, h.inv_value DESC NULLS LAST, h.tg_prc DESC NULLS LAST
  ) = 1
), marked AS (
  SELECT *, CASE WHEN lag(until) OVER w = day AND lag((on_hand, on_order, tg_prc, inv_value)) OVER w
    IS NOT DISTINCT FROM (on_hand, on_order, tg_prc, inv_value) THEN 0 ELSE 1 END AS begins
  FROM newest WINDOW w AS (PARTITION BY store_id, item_id ORDER BY day)
), runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY store_id, item_id ORDER BY day) AS run FROM marked
)
SELECT store_id, item_id, min(day) AS inv_start_date, CAST(max(until) - INTERVAL 1 DAY AS DATE) AS inv_end_date,
  on_hand, on_order, tg_prc, inv_value
FROM runs GROUP BY store_id, item_id, run, on_hand, on_order, tg_prc, inv_value
