-- table = raw_customer
-- key = customer_id
SELECT * FROM $history_of_copies
