SELECT * EXCLUDE (ingest_date), max(modified_date) OVER () AS next_watermark FROM raw_salesorderheader
WHERE modified_date >= TIMESTAMP '2024-12-01 00:00:00'
