SELECT DISTINCT * EXCLUDE (ingest_date) FROM raw_salesorderdetail
