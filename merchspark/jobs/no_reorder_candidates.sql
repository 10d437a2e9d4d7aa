-- Items needing a no-reorder period on 2016-06-07.
WITH ex AS (
  SELECT DISTINCT TRY_CAST(trim(line) AS BIGINT) AS item_id FROM upload_line
  WHERE file_name = 'reorder_exempt.csv' AND regexp_full_match(trim(line), '[+-]?[0-9]+')
),
dcs AS (
  SELECT DISTINCT item_id FROM stock_interval
  WHERE store_id = 7100 AND on_hand > 0
    AND inv_start_date <= DATE '2016-06-07' AND inv_end_date >= DATE '2016-06-07'
),
base AS (
  SELECT item_id FROM merch_item
  WHERE status = 'P' AND grp_dept_id IN (19, 20)
    AND item_id NOT IN (SELECT item_id FROM no_reorder_period WHERE edate >= DATE '2016-06-17')
    AND item_id NOT IN (SELECT item_id FROM ex WHERE item_id IS NOT NULL)
),
cand AS (SELECT item_id FROM base WHERE item_id NOT IN (SELECT item_id FROM dcs)),
rel AS (SELECT item_id FROM base WHERE item_id IN (SELECT item_id FROM dcs)),
ext AS (
  SELECT item_id, sdate, no_reord_id, edate AS old_edate, DATE '2016-06-17' AS new_edate
  FROM no_reorder_period WHERE edate < DATE '2016-06-17' AND item_id IN (SELECT item_id FROM cand)
),
ins AS (
  SELECT item_id, DATE '2016-06-06' AS sdate, DATE '2016-06-17' AS edate, 55 AS no_reord_id
  FROM cand WHERE item_id NOT IN (SELECT item_id FROM ext)
),
upkept AS (
  SELECT item_id, sdate,
         CASE WHEN item_id IN (SELECT item_id FROM cand) AND edate < DATE '2016-06-17'
              THEN DATE '2016-06-17' ELSE edate END AS edate,
         no_reord_id
  FROM no_reorder_period
  UNION ALL SELECT * FROM ins
)
SELECT item_id FROM cand
