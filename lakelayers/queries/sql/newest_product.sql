SELECT * FROM raw_product
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_date DESC NULLS LAST, ingest_date DESC) = 1
