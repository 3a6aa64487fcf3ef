SELECT * EXCLUDE (ingest_date), TIMESTAMP '2025-01-01 02:00:00' AS _loaded_at
FROM (FROM $newest_salesorderdetail UNION ALL FROM raw_salesorderdetail WHERE sales_order_detail_id IS NULL)
