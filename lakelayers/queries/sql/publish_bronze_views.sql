WITH address AS $bronze_address,
customer AS $bronze_customer,
customeraddress AS $bronze_customeraddress,
product AS $bronze_product,
productmodel AS $bronze_productmodel,
salesorderdetail AS $bronze_salesorderdetail,
salesorderheader AS $bronze_salesorderheader
SELECT 'bronze_address' AS view_name, (SELECT string_agg(column_name) FROM (DESCRIBE FROM address)) AS column_names,
       count(*) AS row_count, max(modified_date) AS newest_modified FROM address
UNION ALL
SELECT 'bronze_customer', (SELECT string_agg(column_name) FROM (DESCRIBE FROM customer)),
       count(*), max(modified_date) FROM customer
UNION ALL
SELECT 'bronze_customeraddress', (SELECT string_agg(column_name) FROM (DESCRIBE FROM customeraddress)),
       count(*), max(modified_date) FROM customeraddress
UNION ALL
SELECT 'bronze_product', (SELECT string_agg(column_name) FROM (DESCRIBE FROM product)),
       count(*), max(modified_date) FROM product
UNION ALL
SELECT 'bronze_productmodel', (SELECT string_agg(column_name) FROM (DESCRIBE FROM productmodel)),
       count(*), max(modified_date) FROM productmodel
UNION ALL
SELECT 'bronze_salesorderdetail', (SELECT string_agg(column_name) FROM (DESCRIBE FROM salesorderdetail)),
       count(*), max(modified_date) FROM salesorderdetail
UNION ALL
SELECT 'bronze_salesorderheader', (SELECT string_agg(column_name) FROM (DESCRIBE FROM salesorderheader)),
       count(*), max(modified_date) FROM salesorderheader
