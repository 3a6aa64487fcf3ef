-- table = raw_salesorderheader
-- key = sales_order_id
SELECT * FROM $history_of_increments
