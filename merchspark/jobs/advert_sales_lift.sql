WITH adverts AS (
  SELECT *, CAST(adv_edate - adv_sdate + 1 AS INTEGER) AS days FROM ad_agreement
  WHERE rtp_stat_id IN (2, 3) AND vendor_id IS NOT NULL AND prod_dept_id IS NOT NULL
    AND adv_sdate > DATE '2015-06-07' AND adv_edate <= DATE '2016-06-07'
), lines AS (
  SELECT i.buy_vendor_id AS vendor_id, i.prod_dept_id, p.bus_date, p.qty_sold, p.net_sales_amt + p.coup_amt AS revenue
  FROM pos_line p JOIN merch_item i ON i.item_id = p.item_id WHERE p.is_ovrng = 'N'
), sales AS (
  SELECT a.adv_id, a.rtp_id,
    sum(l.qty_sold) FILTER (l.bus_date >= a.adv_sdate) AS advert_units,
    sum(l.qty_sold) FILTER (l.bus_date < a.adv_sdate) AS prior_units,
    sum(l.revenue) FILTER (l.bus_date >= a.adv_sdate) AS advert_revenue,
    sum(l.revenue) FILTER (l.bus_date < a.adv_sdate) AS prior_revenue
  FROM adverts a JOIN lines l ON l.vendor_id = a.vendor_id AND l.prod_dept_id = a.prod_dept_id
    AND l.bus_date BETWEEN a.adv_sdate - a.days AND a.adv_edate
  GROUP BY 1, 2
), money AS (
  SELECT adv_id, rtp_id,
    coalesce(list_sum(list_transform(list_filter(claims, lambda c: c.fund_type_id IN (1, 2, 3, 4)), lambda c: c.clm_amt)), 0)
    + CASE WHEN len(claims) = 0
        THEN coalesce(list_sum(list_transform(list_filter(funds, lambda f: f.fund_type_id IN (1, 2)), lambda f: f.fund_amt)), 0) ELSE 0 END
    + CASE WHEN len(list_filter(claims, lambda c: c.fund_type_id IS NOT NULL)) = 0
        THEN coalesce(list_sum(list_transform(list_filter(funds, lambda f: f.fund_type_id IN (3, 4)), lambda f: f.fund_amt)), 0) ELSE 0 END AS ad_funds
  FROM adverts
)
SELECT a.adv_id, a.rtp_id, a.vendor_id, a.prod_dept_id,
  CAST(coalesce(s.advert_units, 0) AS BIGINT) AS advert_units, CAST(coalesce(s.prior_units, 0) AS BIGINT) AS prior_units,
  coalesce(s.advert_revenue, 0) AS advert_revenue, coalesce(s.prior_revenue, 0) AS prior_revenue,
  CASE WHEN s.prior_revenue > 0 THEN coalesce(s.advert_revenue, 0)::DOUBLE / s.prior_revenue::DOUBLE END AS lift, m.ad_funds
FROM adverts a
LEFT JOIN sales s ON s.adv_id = a.adv_id AND s.rtp_id = a.rtp_id
JOIN money m ON m.adv_id = a.adv_id AND m.rtp_id = a.rtp_id
