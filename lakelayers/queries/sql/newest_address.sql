SELECT * FROM raw_address
WHERE address_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY modified_date DESC NULLS LAST, ingest_date DESC) = 1
