-- table = raw_customeraddress
-- key = customer_id, address_id
SELECT * FROM $history_of_copies
