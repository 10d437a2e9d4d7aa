-- Per business date, till lines whose item or store is unknown.
SELECT bus_date,
       count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM merch_item)) AS unknown_item_lines,
       count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM store_location)) AS unknown_store_lines
FROM pos_line
GROUP BY bus_date
HAVING unknown_item_lines > 0 OR unknown_store_lines > 0
