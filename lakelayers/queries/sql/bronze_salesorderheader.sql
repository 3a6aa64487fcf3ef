SELECT * EXCLUDE (ingest_date), TIMESTAMP '2025-01-01 02:00:00' AS _loaded_at
FROM (FROM $newest_salesorderheader UNION ALL FROM raw_salesorderheader WHERE sales_order_id IS NULL)
