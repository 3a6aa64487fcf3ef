WITH checked(table_name, key_name, id, scope, nulls) AS (
    SELECT 'raw_address', 'address_id', address_id, ingest_date,
           MAP {'city': city IS NULL, 'country_region': country_region IS NULL}
    FROM raw_address
    UNION ALL
    SELECT 'raw_customer', 'customer_id', customer_id, ingest_date,
           MAP {'email_address': email_address IS NULL}
    FROM raw_customer
    UNION ALL
    SELECT 'raw_customeraddress', NULL, NULL, ingest_date,
           MAP {'customer_id': customer_id IS NULL, 'address_id': address_id IS NULL,
                'address_type': address_type IS NULL}
    FROM raw_customeraddress
    UNION ALL
    SELECT 'raw_product', 'product_id', product_id, ingest_date,
           MAP {'product_name': product_name IS NULL, 'standard_cost': standard_cost IS NULL,
                'list_price': list_price IS NULL}
    FROM raw_product
    UNION ALL
    SELECT 'raw_productcategory', 'product_category_id', product_category_id, ingest_date,
           MAP {'category_name': category_name IS NULL}
    FROM raw_productcategory
    UNION ALL
    SELECT 'raw_productdescription', 'product_description_id', product_description_id, ingest_date,
           MAP {}
    FROM raw_productdescription
    UNION ALL
    SELECT 'raw_productmodel', 'product_model_id', product_model_id, ingest_date,
           MAP {'model_name': model_name IS NULL}
    FROM raw_productmodel
    UNION ALL
    SELECT 'raw_salesorderdetail', 'sales_order_detail_id', sales_order_detail_id, ingest_date,
           MAP {'sales_order_id': sales_order_id IS NULL, 'product_id': product_id IS NULL,
                'order_qty': order_qty IS NULL}
    FROM raw_salesorderdetail
    UNION ALL
    SELECT 'raw_salesorderheader', 'sales_order_id', sales_order_id, ingest_date,
           MAP {'customer_id': customer_id IS NULL, 'order_date': order_date IS NULL, 'total_due': total_due IS NULL}
    FROM raw_salesorderheader
)
SELECT * FROM $results_of_rules
