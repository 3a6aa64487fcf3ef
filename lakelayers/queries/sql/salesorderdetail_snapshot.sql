-- table = raw_salesorderdetail
-- key = sales_order_detail_id
SELECT * FROM $history_of_increments
