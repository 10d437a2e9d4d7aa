-- Transactions at each store that collected a reservation.
SELECT DISTINCT pos_trans_id, store_id FROM pos_line WHERE resv_pickup_no IS NOT NULL
