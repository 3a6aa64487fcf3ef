SELECT * FROM raw_productcategory
WHERE product_category_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_category_id ORDER BY modified_date DESC NULLS LAST, ingest_date DESC
) = 1
