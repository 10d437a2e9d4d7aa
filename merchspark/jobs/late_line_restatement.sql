-- Per business date, lines loaded more than a day after it.
SELECT bus_date,
       count(*) FILTER (WHERE CAST(load_ts AS DATE) - bus_date > 1) AS late_lines,
       sum(qty_sold) FILTER (WHERE CAST(load_ts AS DATE) - bus_date > 1) AS late_units,
       sum(net_sales_amt) FILTER (WHERE CAST(load_ts AS DATE) - bus_date > 1) AS late_net_sales,
       count(*) AS all_lines
FROM pos_line
GROUP BY bus_date
HAVING late_lines > 0
