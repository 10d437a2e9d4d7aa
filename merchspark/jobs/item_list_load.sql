-- Uploaded item list after its header: key or rejection reason per line.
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
SELECT line_no, item_key, status FROM parsed
