SELECT * FROM raw_productmodel
WHERE product_model_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_model_id ORDER BY modified_date DESC NULLS LAST, ingest_date DESC) = 1
