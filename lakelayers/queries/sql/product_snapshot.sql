-- table = raw_product
-- key = product_id
SELECT * FROM $history_of_copies
