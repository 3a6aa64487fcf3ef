SELECT l.* EXCLUDE (scd_id, updated_at, valid_from, valid_to),
       p.* EXCLUDE (product_id, product_category_id, product_model_id, row_guid, modified_date, ingest_date),
       h.* EXCLUDE (sales_order_id, row_guid, modified_date, ingest_date)
FROM $salesorderdetail_snapshot l
LEFT JOIN $newest_product p ON p.product_id = l.product_id
LEFT JOIN $newest_salesorderheader h ON h.sales_order_id = l.sales_order_id
