WITH cuts AS (
  SELECT DISTINCT c.change_id, c.item_id, c.effective_date, c.old_cost - c.new_cost AS cut, i.buy_vendor_id AS vendor_id
  FROM vendor_cost_change c JOIN merch_item i ON i.item_id = c.item_id
  WHERE c.new_cost < c.old_cost AND c.effective_date > DATE '2015-06-07' AND c.effective_date <= DATE '2016-06-07'
), held AS (
  SELECT c.change_id, c.vendor_id, c.cut, coalesce(sum(s.on_hand), 0) AS units
  FROM cuts c LEFT JOIN stock_interval s
    ON s.item_id = c.item_id AND s.on_hand > 0
    AND s.inv_start_date <= c.effective_date AND s.inv_end_date >= c.effective_date
  GROUP BY 1, 2, 3
)
SELECT h.vendor_id, v.name, count(*) AS changes, CAST(sum(h.units) AS BIGINT) AS protected_units,
  sum(h.cut * h.units) AS claim_value
FROM held h LEFT JOIN merch_vendor v ON v.vendor_id = h.vendor_id
GROUP BY 1, 2
