-- table = raw_productmodel
-- key = product_model_id
SELECT * FROM $history_of_copies
