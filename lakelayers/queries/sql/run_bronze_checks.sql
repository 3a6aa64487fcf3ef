WITH checked(table_name, key_name, id, scope, nulls) AS (
    SELECT 'bronze_address', 'address_id', address_id, NULL,
           MAP {'_loaded_at': _loaded_at IS NULL}
    FROM $bronze_address
    UNION ALL
    SELECT 'bronze_customer', 'customer_id', customer_id, NULL,
           MAP {'_loaded_at': _loaded_at IS NULL, 'email_address': email_address IS NULL}
    FROM $bronze_customer
    UNION ALL
    SELECT 'bronze_customeraddress', NULL, NULL, NULL,
           MAP {'_loaded_at': _loaded_at IS NULL, 'customer_id': customer_id IS NULL,
                'address_id': address_id IS NULL}
    FROM $bronze_customeraddress
    UNION ALL
    SELECT 'bronze_product', 'product_id', product_id, NULL,
           MAP {'_loaded_at': _loaded_at IS NULL, 'product_name': product_name IS NULL}
    FROM $bronze_product
    UNION ALL
    SELECT 'bronze_productmodel', 'product_model_id', product_model_id, NULL,
           MAP {'_loaded_at': _loaded_at IS NULL}
    FROM $bronze_productmodel
    UNION ALL
    SELECT 'bronze_salesorderdetail', 'sales_order_detail_id', sales_order_detail_id, NULL,
           MAP {'_loaded_at': _loaded_at IS NULL, 'sales_order_id': sales_order_id IS NULL}
    FROM $bronze_salesorderdetail
    UNION ALL
    SELECT 'bronze_salesorderheader', 'sales_order_id', sales_order_id, NULL,
           MAP {'_loaded_at': _loaded_at IS NULL, 'customer_id': customer_id IS NULL,
                'order_date': order_date IS NULL}
    FROM $bronze_salesorderheader
)
SELECT * FROM $results_of_rules
