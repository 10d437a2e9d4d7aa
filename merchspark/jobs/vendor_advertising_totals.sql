-- Advertising money per vendor with each claim and fund counted once.
WITH agr AS (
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
SELECT * FROM totals
