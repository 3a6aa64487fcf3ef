SELECT * EXCLUDE (scd_id, updated_at, valid_from, valid_to), valid_from::DATE AS last_change_date
FROM $product_snapshot
WHERE valid_to IS NULL
