SELECT * EXCLUDE (password_hash, password_salt, ingest_date), TIMESTAMP '2025-01-01 02:00:00' AS _loaded_at
FROM (FROM $newest_customer UNION ALL FROM raw_customer WHERE customer_id IS NULL)
