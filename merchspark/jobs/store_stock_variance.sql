WITH opening AS (
  SELECT store_id, item_id, CASE WHEN min(on_hand) = max(on_hand) THEN CAST(min(on_hand) AS BIGINT) END AS units
  FROM stock_interval WHERE inv_start_date <= DATE '2016-05-10' AND inv_end_date >= DATE '2016-05-10' GROUP BY 1, 2
), closing AS (
  SELECT store_id, item_id, CASE WHEN min(on_hand) = max(on_hand) THEN CAST(min(on_hand) AS BIGINT) END AS units
  FROM stock_interval WHERE inv_start_date <= DATE '2016-06-07' AND inv_end_date >= DATE '2016-06-07' GROUP BY 1, 2
), documents AS (
  SELECT DISTINCT ON (doc_no, doc_line) store_id, item_id, doc_type, qty
  FROM stock_movement WHERE doc_date > DATE '2016-05-10' AND doc_date <= DATE '2016-06-07'
), moved AS (
  SELECT store_id, item_id,
    CAST(coalesce(sum(qty) FILTER (doc_type = 'RCV'), 0) AS BIGINT) AS received,
    CAST(coalesce(sum(qty) FILTER (doc_type = 'RTN'), 0) AS BIGINT) AS returned,
    CAST(coalesce(sum(qty) FILTER (doc_type = 'MKD'), 0) AS BIGINT) AS adjusted
  FROM documents GROUP BY 1, 2
), sales AS (
  SELECT store_id, item_id, CAST(sum(qty_sold) AS BIGINT) AS sold
  FROM pos_line WHERE bus_date > DATE '2016-05-10' AND bus_date <= DATE '2016-06-07' AND is_ovrng = 'N' GROUP BY 1, 2
), ledger AS (
  SELECT o.store_id, o.item_id, o.units AS opening_units, coalesce(m.received, 0) AS received, coalesce(m.returned, 0) AS returned,
    coalesce(m.adjusted, 0) AS adjusted, coalesce(s.sold, 0) AS sold, c.units AS closing_units
  FROM opening o
  JOIN closing c ON c.store_id = o.store_id AND c.item_id = o.item_id
  JOIN store_location l ON l.store_id = o.store_id AND l.loc_type = 'STORE'
  LEFT JOIN moved m ON m.store_id = o.store_id AND m.item_id = o.item_id
  LEFT JOIN sales s ON s.store_id = o.store_id AND s.item_id = o.item_id
)
SELECT g.*, closing_units - (opening_units + received - returned + adjusted - sold) AS variance,
  (closing_units - (opening_units + received - returned + adjusted - sold)) * i.cost AS variance_value
FROM ledger g LEFT JOIN merch_item i ON i.item_id = g.item_id
