-- table = raw_address
-- key = address_id
SELECT * FROM $history_of_copies
