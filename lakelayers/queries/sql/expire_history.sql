SELECT * EXCLUDE (scd_id, updated_at) FROM $salesorderheader_snapshot
WHERE valid_to IS NULL OR valid_to >= TIMESTAMP '2024-12-02 02:00:00'
