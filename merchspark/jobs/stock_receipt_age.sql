WITH stock AS (
  SELECT store_id, item_id, CAST(sum(on_hand) AS BIGINT) AS stock FROM stock_interval
  WHERE inv_start_date <= DATE '2016-06-07' AND inv_end_date >= DATE '2016-06-07'
  GROUP BY 1, 2 HAVING sum(on_hand) > 0
), receipts AS (
  SELECT DISTINCT ON (doc_no, doc_line) store_id, item_id, doc_date, qty FROM stock_movement
  WHERE doc_type = 'RCV' AND qty > 0 AND doc_date <= DATE '2016-06-07'
), days AS (
  SELECT store_id, item_id, doc_date, sum(qty) AS qty FROM receipts GROUP BY 1, 2, 3
), counted AS (
  SELECT s.store_id, s.item_id, DATE '2016-06-07' - d.doc_date AS age,
    greatest(0, least(d.qty, s.stock - coalesce((
      SELECT sum(l.qty) FROM days l WHERE l.store_id = d.store_id AND l.item_id = d.item_id AND l.doc_date > d.doc_date), 0))) AS units
  FROM stock s JOIN days d ON d.store_id = s.store_id AND d.item_id = s.item_id
), aged AS (
  SELECT s.store_id, s.item_id, s.stock,
    CAST(coalesce(sum(c.units) FILTER (c.age <= 90), 0) AS BIGINT) AS units_0_90,
    CAST(coalesce(sum(c.units) FILTER (c.age BETWEEN 91 AND 180), 0) AS BIGINT) AS units_91_180,
    CAST(coalesce(sum(c.units) FILTER (c.age BETWEEN 181 AND 365), 0) AS BIGINT) AS units_181_365,
    CAST(coalesce(sum(c.units) FILTER (c.age > 365), 0) AS BIGINT) AS units_over_365,
    CAST(s.stock - coalesce(sum(c.units), 0) AS BIGINT) AS units_undated
  FROM stock s LEFT JOIN counted c ON c.store_id = s.store_id AND c.item_id = s.item_id
  GROUP BY 1, 2, 3
)
SELECT a.*, a.stock * i.cost AS stock_value FROM aged a LEFT JOIN merch_item i ON i.item_id = a.item_id
