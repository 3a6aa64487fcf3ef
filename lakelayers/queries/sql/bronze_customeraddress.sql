SELECT * EXCLUDE (ingest_date), TIMESTAMP '2025-01-01 02:00:00' AS _loaded_at
FROM (FROM $newest_customeraddress UNION ALL FROM raw_customeraddress WHERE customer_id IS NULL OR address_id IS NULL)
