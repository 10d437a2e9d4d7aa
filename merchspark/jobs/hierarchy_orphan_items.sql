-- Items whose category 2 is missing from the hierarchy or sits elsewhere in it.
SELECT i.item_id, i.prod_cat2_key,
       CASE WHEN h.prod_cat2_key IS NULL THEN 'missing' ELSE 'mismatch' END AS problem
FROM merch_item i LEFT JOIN merch_hierarchy h ON h.prod_cat2_key = i.prod_cat2_key
WHERE h.prod_cat2_key IS NULL
   OR i.prod_code IS DISTINCT FROM h.prod_code OR i.prod_cat1_key IS DISTINCT FROM h.prod_cat1_key
   OR i.prod_dept_id IS DISTINCT FROM h.prod_dept_id OR i.grp_dept_id IS DISTINCT FROM h.grp_dept_id
