SELECT * FROM raw_customeraddress
WHERE customer_id IS NOT NULL AND address_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, address_id ORDER BY modified_date DESC NULLS LAST, ingest_date DESC
) = 1
