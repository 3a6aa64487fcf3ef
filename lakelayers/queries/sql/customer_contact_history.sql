-- table = contacts
-- key = customer_id
WITH contacts AS (
    SELECT customer_id, company_name, sales_person, email_address, phone, row_guid, modified_date, ingest_date
    FROM raw_customer
)
SELECT * EXCLUDE (scd_id, updated_at) FROM $history_of_copies
