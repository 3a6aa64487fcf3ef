SELECT * EXCLUDE (ingest_date), TIMESTAMP '2025-01-01 02:00:00' AS _loaded_at
FROM (FROM $newest_product UNION ALL FROM raw_product WHERE product_id IS NULL)
