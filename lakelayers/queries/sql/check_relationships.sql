WITH uses(table_name, column_name, id, found) AS (
    SELECT 'raw_salesorderdetail', 'sales_order_id', sales_order_id,
           sales_order_id IN (SELECT sales_order_id FROM raw_salesorderheader)
    FROM $newest_salesorderdetail
    UNION ALL
    SELECT 'raw_salesorderdetail', 'product_id', product_id,
           product_id IN (SELECT product_id FROM raw_product)
    FROM $newest_salesorderdetail
    UNION ALL
    SELECT 'raw_salesorderheader', 'customer_id', customer_id,
           customer_id IN (SELECT customer_id FROM raw_customer)
    FROM $newest_salesorderheader
    UNION ALL
    SELECT 'raw_salesorderheader', 'ship_to_address_id', ship_to_address_id,
           ship_to_address_id IN (SELECT address_id FROM raw_address)
    FROM $newest_salesorderheader
    UNION ALL
    SELECT 'raw_salesorderheader', 'bill_to_address_id', bill_to_address_id,
           bill_to_address_id IN (SELECT address_id FROM raw_address)
    FROM $newest_salesorderheader
    UNION ALL
    SELECT 'raw_customeraddress', 'customer_id', customer_id,
           customer_id IN (SELECT customer_id FROM raw_customer)
    FROM $newest_customeraddress
    UNION ALL
    SELECT 'raw_customeraddress', 'address_id', address_id,
           address_id IN (SELECT address_id FROM raw_address)
    FROM $newest_customeraddress
    UNION ALL
    SELECT 'raw_product', 'product_model_id', product_model_id,
           product_model_id IN (SELECT product_model_id FROM raw_productmodel)
    FROM $newest_product
    UNION ALL
    SELECT 'raw_product', 'product_category_id', product_category_id,
           product_category_id IN (SELECT product_category_id FROM raw_productcategory)
    FROM $newest_product
)
SELECT table_name, column_name, count(*) AS checked_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NOT TRUE) AS orphan_values
FROM uses
GROUP BY 1, 2
