WITH checked(table_name, key_name, id, scope, nulls) AS (
    SELECT 'silver_customer', 'customer_id', customer_id, NULL,
           MAP {'email_address': email_address IS NULL, 'full_name': full_name IS NULL,
                'modified_date': modified_date IS NULL}
    FROM $silver_customer
    UNION ALL
    SELECT 'silver_product', 'product_id', product_id, NULL,
           MAP {'product_name': product_name IS NULL, 'standard_cost': standard_cost IS NULL,
                'list_price': list_price IS NULL, 'sell_start_date': sell_start_date IS NULL}
    FROM $silver_product
    UNION ALL
    SELECT 'silver_salesorder', 'sales_order_detail_id', sales_order_detail_id, NULL,
           MAP {'sales_order_id': sales_order_id IS NULL, 'customer_id': customer_id IS NULL,
                'order_date': order_date IS NULL, 'product_id': product_id IS NULL, 'order_qty': order_qty IS NULL,
                'unit_price': unit_price IS NULL, 'line_total': line_total IS NULL, 'total_due': total_due IS NULL}
    FROM $silver_salesorder
)
SELECT * FROM $results_of_rules
