-- key = product_id
WITH earlier AS (
    WITH raw_product AS (FROM raw_product WHERE ingest_date < DATE '2024-12-01')
    SELECT * EXCLUDE (_loaded_at) FROM $silver_product
),
later AS (SELECT * EXCLUDE (_loaded_at) FROM $silver_product)
FROM $changes_from_earlier_to_later
