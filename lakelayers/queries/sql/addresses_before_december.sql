-- table = (FROM raw_address WHERE ingest_date < DATE '2024-12-01')
-- key = address_id
SELECT * FROM $history_of_copies
