-- One row per vendor over 2015-06-08 .. 2016-06-07 with every scorecard section.
WITH st AS (SELECT i.buy_vendor_id, v.name, i.cost,
       coalesce(sum(CASE WHEN i.availability LIKE 'DELETED%' AND i.returnable = 2 THEN si.on_hand * i.cost END), 0) AS del_nonrtn_inv,
       coalesce(sum(CASE WHEN i.availability LIKE 'NOT AVAILABLE%' AND i.returnable = 2 THEN si.on_hand * i.cost END), 0) AS nonrtn_notavl_inv,
       coalesce(sum(CASE WHEN i.availability LIKE 'AVAILABLE%' THEN si.on_hand * i.cost END), 0) AS curr_avl_inv
FROM stock_interval si
JOIN merch_item i ON i.item_id = si.item_id
JOIN store_location l ON l.store_id = si.store_id
LEFT JOIN merch_vendor v ON v.vendor_id = i.buy_vendor_id
WHERE si.inv_start_date <= DATE '2016-06-07' AND si.inv_end_date >= DATE '2016-06-07'
  AND i.grp_dept_id = 3 AND l.loc_type = 'STORE'
GROUP BY i.buy_vendor_id, v.name, i.cost),
dc AS (SELECT i.buy_vendor_id, v.name, i.cost,
       coalesce(sum(CASE WHEN i.availability LIKE 'DELETED%' AND i.returnable = 2 THEN si.on_hand * i.cost END), 0) AS del_nonrtn_inv,
       coalesce(sum(CASE WHEN i.availability LIKE 'NOT AVAILABLE%' AND i.returnable = 2 THEN si.on_hand * i.cost END), 0) AS nonrtn_notavl_inv,
       coalesce(sum(CASE WHEN i.availability LIKE 'AVAILABLE%' THEN si.on_hand * i.cost END), 0) AS curr_avl_inv
FROM stock_interval si
JOIN merch_item i ON i.item_id = si.item_id
JOIN store_location l ON l.store_id = si.store_id
LEFT JOIN merch_vendor v ON v.vendor_id = i.buy_vendor_id
WHERE si.inv_start_date <= DATE '2016-06-07' AND si.inv_end_date >= DATE '2016-06-07'
  AND i.grp_dept_id = 3 AND l.loc_type = 'DC'
GROUP BY i.buy_vendor_id, v.name, i.cost),
vs AS (WITH sales AS (
  SELECT i.buy_vendor_id, i.mfr_id, p.net_sales_amt + p.coup_amt AS rev, p.net_cost
  FROM pos_line p JOIN merch_item i ON i.item_id = p.item_id
  WHERE p.bus_date > DATE '2015-06-07' AND p.bus_date <= DATE '2016-06-07'
    AND p.store_id >= 9401 AND p.is_ovrng = 'N' AND i.grp_dept_id NOT IN (13, -2, -1)
)
SELECT s.buy_vendor_id, v.name, sum(s.rev) AS revenue, sum(s.net_cost) AS cogs
FROM sales s LEFT JOIN merch_vendor v ON v.vendor_id = s.buy_vendor_id
GROUP BY s.buy_vendor_id, v.name),
vr AS (WITH rcv AS (
  SELECT m.vendor_id, i.mfr_id, i.grp_dept_id, m.qty * m.std_cost AS val
  FROM stock_movement m
  JOIN merch_item i ON i.item_id = m.item_id
  JOIN merch_vendor bv ON bv.vendor_id = i.buy_vendor_id
  WHERE m.doc_type = 'RCV'
    AND m.doc_date > DATE '2015-06-07' AND m.doc_date <= DATE '2016-06-07'
    AND m.vendor_id IS NOT NULL
    AND bv.vend_subtype_id IS NOT NULL
    AND bv.vend_subtype_id NOT LIKE '%TRADE%' AND bv.vend_subtype_id NOT LIKE '%STORE%'
)
SELECT r.vendor_id, v.name, sum(r.val) AS receipt_value
FROM rcv r LEFT JOIN merch_vendor v ON v.vendor_id = r.vendor_id
GROUP BY r.vendor_id, v.name),
rt AS (SELECT v.vendor_id, v.name, sum(m.qty) AS return_units, sum(m.qty * m.std_cost) AS return_cost
FROM stock_movement m
JOIN merch_vendor v ON v.vendor_id = m.shipto
WHERE m.doc_type = 'RTN'
  AND m.doc_date > DATE '2015-06-07' AND m.doc_date <= DATE '2016-06-07'
  AND v.vend_type_id = 1 AND v.inactv_date IS NULL AND v.name NOT LIKE '%HALVERSTONE%'
GROUP BY v.vendor_id, v.name),
ad AS (WITH agr AS (
  SELECT * FROM ad_agreement
  WHERE adv_sdate > DATE '2015-06-07' AND adv_sdate <= DATE '2016-06-07'
    AND rtp_stat_id IN (2, 3) AND vendor_id IS NOT NULL AND prod_dept_id IS NOT NULL
),
claim_money AS (
  SELECT a.adv_id, a.rtp_id, a.vendor_id, coalesce(sum(c.clm_amt), 0) AS amt
  FROM agr a, LATERAL (SELECT unnest(a.claims) AS c) u
  WHERE c.fund_type_id IN (1, 2, 3, 4)
  GROUP BY ALL
),
fund_money AS (
  SELECT a.adv_id, a.rtp_id, a.vendor_id,
         coalesce(sum(CASE
           WHEN f.fund_type_id IN (1, 2) AND len(a.claims) = 0 THEN f.fund_amt
           WHEN f.fund_type_id IN (3, 4)
                AND len(list_filter(a.claims, lambda x: x.fund_type_id IS NOT NULL)) = 0 THEN f.fund_amt
         END), 0) AS amt
  FROM agr a, LATERAL (SELECT unnest(a.funds) AS f) u
  GROUP BY ALL
),
money AS (
  SELECT vendor_id, amt FROM claim_money
  UNION ALL SELECT vendor_id, amt FROM fund_money
  UNION ALL SELECT vendor_id, 0 FROM agr
),
totals AS (SELECT vendor_id, sum(amt) AS ad_funds FROM money GROUP BY vendor_id)
SELECT * FROM totals),
wo AS (SELECT i.buy_vendor_id, v.name, sum(m.qty * m.std_cost) AS writeoff_value
FROM stock_movement m
JOIN merch_item i ON i.item_id = m.item_id
LEFT JOIN merch_vendor v ON v.vendor_id = i.buy_vendor_id
WHERE m.doc_type = 'MKD'
  AND m.doc_date > DATE '2015-06-07' AND m.doc_date <= DATE '2016-06-07'
GROUP BY i.buy_vendor_id, v.name),
u AS (
  SELECT buy_vendor_id AS vendor_id, del_nonrtn_inv AS del_nonrtn_inv_st, nonrtn_notavl_inv AS nonrtn_notavl_inv_st,
         curr_avl_inv AS curr_avl_inv_st, NULL AS del_nonrtn_inv_dc, NULL AS nonrtn_notavl_inv_dc, NULL AS curr_avl_inv_dc,
         NULL AS revenue, NULL AS cogs, NULL AS receipt_value, NULL AS return_units, NULL AS return_cost,
         NULL AS ad_funds, NULL AS writeoff_value FROM st
  UNION ALL SELECT buy_vendor_id, NULL, NULL, NULL, del_nonrtn_inv, nonrtn_notavl_inv, curr_avl_inv,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM dc
  UNION ALL SELECT buy_vendor_id, NULL, NULL, NULL, NULL, NULL, NULL, revenue, cogs,
         NULL, NULL, NULL, NULL, NULL FROM vs
  UNION ALL SELECT vendor_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, receipt_value,
         NULL, NULL, NULL, NULL FROM vr
  UNION ALL SELECT vendor_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         return_units, return_cost, NULL, NULL FROM rt
  UNION ALL SELECT vendor_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, ad_funds, NULL FROM ad
  UNION ALL SELECT buy_vendor_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, writeoff_value FROM wo
)
SELECT u.vendor_id, v.name,
       coalesce(sum(del_nonrtn_inv_st), 0) AS del_nonrtn_inv_st,
       coalesce(sum(nonrtn_notavl_inv_st), 0) AS nonrtn_notavl_inv_st,
       coalesce(sum(curr_avl_inv_st), 0) AS curr_avl_inv_st,
       coalesce(sum(del_nonrtn_inv_dc), 0) AS del_nonrtn_inv_dc,
       coalesce(sum(nonrtn_notavl_inv_dc), 0) AS nonrtn_notavl_inv_dc,
       coalesce(sum(curr_avl_inv_dc), 0) AS curr_avl_inv_dc,
       coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(cogs), 0) AS cogs,
       coalesce(sum(receipt_value), 0) AS receipt_value,
       coalesce(sum(return_units), 0) AS return_units,
       coalesce(sum(return_cost), 0) AS return_cost,
       coalesce(sum(ad_funds), 0) AS ad_funds,
       coalesce(sum(writeoff_value), 0) AS writeoff_value
FROM u LEFT JOIN merch_vendor v ON v.vendor_id = u.vendor_id
GROUP BY u.vendor_id, v.name
