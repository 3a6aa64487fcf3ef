SELECT * EXCLUDE (scd_id, updated_at) FROM $salesorderheader_snapshot
WHERE valid_from <= TIMESTAMP '2024-11-15 02:00:00' AND coalesce(valid_to > TIMESTAMP '2024-11-15 02:00:00', true)
