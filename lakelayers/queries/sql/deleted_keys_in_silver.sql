WITH versions(table_name, key_id, valid_to) AS (
    SELECT 'silver_customer', customer_id, valid_to FROM $customer_snapshot v
    SEMI JOIN $silver_customer s USING (customer_id)
    UNION ALL
    SELECT 'silver_product', product_id, valid_to FROM $product_snapshot v
    SEMI JOIN $silver_product s USING (product_id)
),
deleted AS (
    SELECT table_name, key_id, max(valid_to) AS deleted_at FROM versions GROUP BY 1, 2 HAVING count(valid_to) = count(*)
),
sold AS (
    SELECT unnest(['silver_customer', 'silver_product']) AS table_name, unnest([customer_id, product_id]) AS key_id,
           sales_order_detail_id, line_total
    FROM $silver_salesorder
)
SELECT table_name, key_id, deleted_at, count(sales_order_detail_id) AS line_count,
       coalesce(sum(line_total), 0) AS total_revenue
FROM deleted
LEFT JOIN sold USING (table_name, key_id)
GROUP BY 1, 2, 3
