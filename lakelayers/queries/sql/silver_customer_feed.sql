-- key = customer_id
WITH earlier AS (
    WITH raw_customer AS (FROM raw_customer WHERE ingest_date < DATE '2024-12-01')
    SELECT * EXCLUDE (_loaded_at) FROM $silver_customer
),
later AS (SELECT * EXCLUDE (_loaded_at) FROM $silver_customer)
FROM $changes_from_earlier_to_later
