WITH landed(table_name, id, kept) AS (
    SELECT 'silver_customer', customer_id, customer_id IN (SELECT customer_id FROM $silver_customer) FROM raw_customer
    UNION ALL
    SELECT 'silver_product', product_id, product_id IN (SELECT product_id FROM $silver_product) FROM raw_product
    UNION ALL
    SELECT 'silver_salesorder', sales_order_detail_id,
           sales_order_detail_id IN (SELECT sales_order_detail_id FROM $silver_salesorder)
    FROM raw_salesorderdetail
)
SELECT table_name, count(*) AS landed_rows, count(*) - count(id) AS null_key_rows,
       count(id) - count(DISTINCT id) AS duplicate_rows,
       count(DISTINCT id) FILTER (kept IS NOT TRUE) AS filtered_rows, count(DISTINCT id) FILTER (kept) AS silver_rows
FROM landed
GROUP BY 1
