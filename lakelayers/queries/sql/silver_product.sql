SELECT * REPLACE (TIMESTAMP '2025-01-01 02:00:00' AS _loaded_at) FROM $backfill_product
WHERE product_name IS NOT NULL
