SELECT * EXCLUDE (scd_id, updated_at, valid_to) FROM $product_snapshot WHERE valid_to IS NULL
