SELECT * FROM raw_customer
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY modified_date DESC NULLS LAST, ingest_date DESC) = 1
