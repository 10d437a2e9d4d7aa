-- Hierarchy descriptions and return-vendor name of the items in the uploaded list.
WITH l AS (
  SELECT line_no, regexp_replace(line, '^[ \r]+|[ \r]+$', '', 'g') AS s
  FROM upload_line WHERE file_name = 'item_list_nonmedia.csv' AND line_no > 1
),
parsed AS (
  SELECT line_no,
         CASE WHEN len(string_split(s, ',')) > 1 THEN 'extra_field'
              WHEN s = '' THEN 'ok'
              WHEN regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL THEN 'ok'
              ELSE 'bad_value' END AS status,
         CASE WHEN len(string_split(s, ',')) = 1 AND regexp_full_match(s, '[+-]?[0-9]+')
              THEN TRY_CAST(s AS BIGINT) END AS item_key
  FROM l
)
SELECT i.item_id, i.title, i.artist_lname, i.artist_fname, i.prod_code, h.prod_cat1_descr,
       h.prod_cat2_descr, h.prod_dept_id, h.grp_dept_id, trim(v.name) AS vendor_name,
       h.grp_dept_descr, h.prod_dept_descr
FROM parsed k
JOIN merch_item i ON i.item_id = k.item_key
JOIN merch_hierarchy h ON h.prod_cat2_key = i.prod_cat2_key AND h.prod_code = i.prod_code
                      AND h.prod_cat1_key = i.prod_cat1_key
LEFT JOIN merch_vendor v ON v.vendor_id = i.rtn_vendor_id
WHERE k.status = 'ok' AND i.grp_dept_id IN (20, 19, 5, 7, 8, 6, 11, 9, 21)
