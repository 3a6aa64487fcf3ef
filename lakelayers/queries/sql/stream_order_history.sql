SELECT * EXCLUDE (scd_id, updated_at) FROM $salesorderdetail_snapshot
