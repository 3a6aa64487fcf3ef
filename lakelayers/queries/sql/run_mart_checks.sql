WITH checked(table_name, key_name, id, scope, nulls) AS (
    SELECT 'dim_customer', 'customer_sk', customer_sk, NULL,
           MAP {'customer_id': customer_id IS NULL, 'address_id': address_id IS NULL}
    FROM $dim_customer
    UNION ALL
    SELECT 'dim_product', 'product_sk', product_sk, NULL,
           MAP {'product_name': product_name IS NULL, 'sell_start_date': sell_start_date IS NULL}
    FROM $dim_product
    UNION ALL
    SELECT 'fact_sales', 'sales_order_detail_id', sales_order_detail_id, NULL,
           MAP {'sales_order_id': sales_order_id IS NULL, 'order_qty': order_qty IS NULL,
                'product_id': product_id IS NULL, 'unit_price': unit_price IS NULL, 'line_total': line_total IS NULL,
                'product_name': product_name IS NULL, 'product_number': product_number IS NULL,
                'standard_cost': standard_cost IS NULL, 'list_price': list_price IS NULL,
                'sell_start_date': sell_start_date IS NULL, 'order_date': order_date IS NULL,
                'customer_id': customer_id IS NULL, 'sub_total': sub_total IS NULL, 'tax_amt': tax_amt IS NULL,
                'freight': freight IS NULL, 'total_due': total_due IS NULL}
    FROM $fact_sales
)
SELECT * FROM $results_of_rules
