WITH newest(table_name, newest_modified) AS (
    SELECT 'raw_address', max(modified_date) FROM raw_address
    UNION ALL SELECT 'raw_customer', max(modified_date) FROM raw_customer
    UNION ALL SELECT 'raw_customeraddress', max(modified_date) FROM raw_customeraddress
    UNION ALL SELECT 'raw_product', max(modified_date) FROM raw_product
    UNION ALL SELECT 'raw_productcategory', max(modified_date) FROM raw_productcategory
    UNION ALL SELECT 'raw_productdescription', max(modified_date) FROM raw_productdescription
    UNION ALL SELECT 'raw_productmodel', max(modified_date) FROM raw_productmodel
    UNION ALL SELECT 'raw_salesorderdetail', max(modified_date) FROM raw_salesorderdetail
    UNION ALL SELECT 'raw_salesorderheader', max(modified_date) FROM raw_salesorderheader
)
SELECT *, date_diff('microsecond', newest_modified, TIMESTAMP '2025-01-01 02:00:00') / 1e6 / 3600 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
           AS check_status
FROM newest
