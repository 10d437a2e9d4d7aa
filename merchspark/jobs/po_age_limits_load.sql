-- Both uploaded age-limit files, one row per line with its validity.
WITH l AS (
  SELECT CASE file_name WHEN 'po_age_by_code.csv' THEN 'code' ELSE 'dept' END AS kind, line_no,
         regexp_replace(line, '^[ \r]+|[ \r]+$', '', 'g') AS s
  FROM upload_line WHERE file_name IN ('po_age_by_code.csv', 'po_age_by_dept.csv')
),
p AS (
  SELECT kind, line_no,
         TRY_CAST(regexp_extract(s, '^([+-]?[0-9]+),([+-]?[0-9]+)$', 1) AS SMALLINT) AS k,
         TRY_CAST(regexp_extract(s, '^([+-]?[0-9]+),([+-]?[0-9]+)$', 2) AS SMALLINT) AS d,
         regexp_full_match(s, '[+-]?[0-9]+,[+-]?[0-9]+') AS shape
  FROM l
)
SELECT kind, line_no,
       CASE WHEN shape AND k IS NOT NULL AND d IS NOT NULL THEN CAST(k AS INTEGER) END AS key,
       CASE WHEN shape AND k IS NOT NULL AND d IS NOT NULL THEN CAST(d AS INTEGER) END AS num_days,
       coalesce(shape AND k IS NOT NULL AND d IS NOT NULL, false) AS valid
FROM p
