-- Distinct exempted item ids with the number of lines giving each.
SELECT TRY_CAST(trim(line) AS BIGINT) AS item_id, count(*) AS lines
FROM upload_line
WHERE file_name = 'reorder_exempt.csv' AND regexp_full_match(trim(line), '[+-]?[0-9]+')
  AND TRY_CAST(trim(line) AS BIGINT) IS NOT NULL
GROUP BY 1
