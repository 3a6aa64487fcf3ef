WITH checked(table_name, key_name, id, scope, nulls) AS (
    SELECT 'gold_sales_summary', 'order_month', order_month, NULL,
           MAP {'order_year': order_year IS NULL, 'order_month_num': order_month_num IS NULL,
                'total_orders': total_orders IS NULL, 'unique_customers': unique_customers IS NULL,
                'total_units_sold': total_units_sold IS NULL, 'total_revenue': total_revenue IS NULL}
    FROM $gold_sales_summary
    UNION ALL
    SELECT 'gold_customer_lifetime_value', 'customer_id', customer_id, NULL,
           MAP {'full_name': full_name IS NULL, 'order_count': order_count IS NULL,
                'total_revenue': total_revenue IS NULL, 'customer_segment': customer_segment IS NULL}
    FROM $gold_customer_lifetime_value
    UNION ALL
    SELECT 'gold_product_performance', 'product_id', product_id, NULL,
           MAP {'product_name': product_name IS NULL}
    FROM $gold_product_performance
)
SELECT * FROM $results_of_rules
UNION ALL
SELECT 'gold_customer_lifetime_value', 'customer_segment', 'accepted_values', count(DISTINCT customer_segment) AS n,
       if(n = 0, 'pass', 'fail')
FROM $gold_customer_lifetime_value
WHERE customer_segment NOT IN
      ('Champions', 'Loyal Customers', 'Potential Loyalists', 'New Customers', 'At Risk', 'Lost', 'Needs Attention')
