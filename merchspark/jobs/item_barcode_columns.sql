-- Barcodes of each item spread into one column per type.
WITH b AS (SELECT item_id, unnest(barcodes) AS e FROM merch_item)
SELECT item_id,
       max(CASE WHEN e.barcode_type_id = 1 THEN e.barcode END) AS upc,
       max(CASE WHEN e.barcode_type_id = 2 THEN e.barcode END) AS isbn,
       max(CASE WHEN e.barcode_type_id = 3 THEN e.barcode END) AS ean,
       max(CASE WHEN e.barcode_type_id = 4 THEN e.barcode END) AS item_number,
       max(CASE WHEN e.barcode_type_id = 5 THEN e.barcode END) AS upc_s,
       max(CASE WHEN e.barcode_type_id = 6 THEN e.barcode END) AS isbns,
       max(CASE WHEN e.barcode_type_id = 7 THEN e.barcode END) AS gnric,
       max(CASE WHEN e.barcode_type_id = 8 THEN e.barcode END) AS mag,
       max(CASE WHEN e.barcode_type_id = 9 THEN e.barcode END) AS gtin,
       max(CASE WHEN e.barcode_type_id = 10 THEN e.barcode END) AS upcs2,
       max(CASE WHEN e.barcode_type_id = 11 THEN e.barcode END) AS upc_5,
       max(CASE WHEN e.barcode_type_id = 12 THEN e.barcode END) AS upcs3
FROM b GROUP BY item_id
