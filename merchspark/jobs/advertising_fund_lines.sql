-- Advertising money of each claim-fund combination, adverts starting 2015-06-08 .. 2016-06-07.
WITH agr AS (
  SELECT * FROM ad_agreement
  WHERE adv_sdate > DATE '2015-06-07' AND adv_sdate <= DATE '2016-06-07'
    AND rtp_stat_id IN (2, 3) AND vendor_id IS NOT NULL AND prod_dept_id IS NOT NULL
),
lines AS (
  SELECT a.adv_id, a.rtp_id, a.vendor_id, a.prod_dept_id, c.c, f.f
  FROM agr a
  LEFT JOIN LATERAL (SELECT unnest(a.claims) AS c) c ON TRUE
  LEFT JOIN LATERAL (SELECT unnest(a.funds) AS f) f ON TRUE
),
measured AS (
  SELECT adv_id, rtp_id, vendor_id, prod_dept_id, c.adv_clm_id AS adv_clm_id,
         coalesce(CASE WHEN c.fund_type_id = 2 THEN c.clm_amt END, 0) AS placement_funds,
         coalesce(CASE WHEN c.fund_type_id IN (1, 3, 4) THEN c.clm_amt END, 0) AS non_placement_funds,
         coalesce(CASE WHEN f.fund_type_id = 2 AND c.adv_clm_id IS NULL THEN f.fund_amt END, 0) AS secured_placement_funds,
         coalesce(CASE WHEN f.fund_type_id IN (3, 4) AND c.fund_type_id IS NULL THEN f.fund_amt END, 0) AS secured_non_placement_funds,
         coalesce(CASE WHEN c.fund_type_id = 2 THEN c.clm_amt END, 0)
           + coalesce(CASE WHEN f.fund_type_id = 2 AND c.adv_clm_id IS NULL THEN f.fund_amt END, 0) AS total_rda,
         coalesce(CASE WHEN c.fund_type_id = 1 THEN c.clm_amt END, 0)
           + coalesce(CASE WHEN f.fund_type_id = 1 AND c.adv_clm_id IS NULL THEN f.fund_amt END, 0) AS total_co_op
  FROM lines
)
SELECT * FROM measured
