WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2015-06-08', DATE '2016-06-07', INTERVAL 1 DAY)) AS DATE) AS day
), stock AS (
  SELECT s.store_id, s.item_id, d.day, sum(s.on_hand) AS on_hand
  FROM stock_interval s
  JOIN store_location l ON l.store_id = s.store_id AND l.loc_type = 'STORE'
  JOIN days d ON s.inv_start_date <= d.day AND s.inv_end_date >= d.day
  GROUP BY 1, 2, 3
), sold AS (
  SELECT store_id, item_id, bus_date, sum(qty_sold) AS units, sum(net_sales_amt + coup_amt) AS revenue
  FROM pos_line WHERE is_ovrng = 'N' AND mkt_plc_id = 3 GROUP BY 1, 2, 3
), sums AS (
  SELECT s.store_id, s.item_id,
    count(*) FILTER (s.on_hand > 0) AS stocked_days, count(*) FILTER (s.on_hand <= 0) AS out_days,
    CAST(coalesce(sum(p.units) FILTER (s.on_hand > 0), 0) AS BIGINT) AS stocked_units,
    coalesce(sum(p.revenue) FILTER (s.on_hand > 0), 0) AS stocked_revenue
  FROM stock s LEFT JOIN sold p ON p.store_id = s.store_id AND p.item_id = s.item_id AND p.bus_date = s.day
  GROUP BY 1, 2
)
SELECT *, out_days::DOUBLE * stocked_units / stocked_days AS lost_units,
  out_days::DOUBLE * stocked_revenue::DOUBLE / stocked_days AS lost_revenue
FROM sums WHERE out_days > 0 AND stocked_units > 0
