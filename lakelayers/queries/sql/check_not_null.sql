SELECT sales_order_id, customer_id, order_date, total_due, row_guid, modified_date, ingest_date,
       concat_ws(',', if(sales_order_id IS NULL, 'sales_order_id', NULL), if(customer_id IS NULL, 'customer_id', NULL),
                 if(order_date IS NULL, 'order_date', NULL), if(total_due IS NULL, 'total_due', NULL))
           AS missing_columns
FROM raw_salesorderheader
WHERE missing_columns <> ''
