SELECT * EXCLUDE (ingest_date), TIMESTAMP '2025-01-01 02:00:00' AS _loaded_at
FROM (FROM $newest_productmodel UNION ALL FROM raw_productmodel WHERE product_model_id IS NULL)
