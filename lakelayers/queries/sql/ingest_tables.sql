WITH landed(table_name, id, ingest_date) AS (
    SELECT 'address', address_id::TEXT, ingest_date FROM raw_address
    UNION ALL SELECT 'customer', customer_id::TEXT, ingest_date FROM raw_customer
    UNION ALL SELECT 'customeraddress', customer_id || '-' || address_id, ingest_date FROM raw_customeraddress
    UNION ALL SELECT 'product', product_id::TEXT, ingest_date FROM raw_product
    UNION ALL SELECT 'productcategory', product_category_id::TEXT, ingest_date FROM raw_productcategory
    UNION ALL SELECT 'productdescription', product_description_id::TEXT, ingest_date FROM raw_productdescription
    UNION ALL SELECT 'productmodel', product_model_id::TEXT, ingest_date FROM raw_productmodel
    UNION ALL SELECT 'salesorderdetail', sales_order_detail_id::TEXT, ingest_date FROM raw_salesorderdetail
    UNION ALL SELECT 'salesorderheader', sales_order_id::TEXT, ingest_date FROM raw_salesorderheader
)
SELECT table_name, count(*) AS landed_rows,
       count(DISTINCT id) FILTER (ingest_date < DATE '2024-12-01')
           + count(*) FILTER (id IS NULL AND ingest_date < DATE '2024-12-01') AS rows_after_first,
       count(DISTINCT id) + count(*) FILTER (id IS NULL) AS rows_after_second,
       count(*) FILTER (id IS NULL) AS null_key_rows
FROM landed
GROUP BY table_name
