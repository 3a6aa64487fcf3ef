SELECT * FROM raw_salesorderheader
WHERE sales_order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY ingest_date DESC, modified_date DESC NULLS LAST) = 1
