WITH lines AS (
  SELECT row_number() OVER () AS line, item_id, bus_date, qty_sold, net_sales_amt + coup_amt AS charged
  FROM pos_line
  WHERE mkt_plc_id <> 3 AND is_ovrng = 'N' AND qty_sold > 0 AND coup_amt IS NOT NULL
), priced AS (
  SELECT l.line, l.item_id, l.qty_sold, l.charged, max(m.min_prc) * any_value(l.qty_sold) AS floor
  FROM lines l JOIN map_price m
    ON m.item_id = l.item_id AND m.sdate <= l.bus_date AND (m.edate IS NULL OR m.edate >= l.bus_date)
  GROUP BY 1, 2, 3, 4
)
SELECT p.item_id, i.buy_vendor_id, i.title, count(*) AS priced_lines,
  count(*) FILTER (charged < floor) AS breach_lines,
  CAST(sum(qty_sold) FILTER (charged < floor) AS BIGINT) AS breach_units,
  sum(floor - charged) FILTER (charged < floor) AS shortfall
FROM priced p LEFT JOIN merch_item i ON i.item_id = p.item_id
GROUP BY 1, 2, 3 HAVING count(*) FILTER (charged < floor) > 0
