SELECT ingest_date, count(*) AS row_count, count(*) - count(sales_order_detail_id) AS null_line_ids,
       count(*) - count(sales_order_id) AS null_order_ids, count(*) - count(product_id) AS null_product_ids,
       count(*) - count(order_qty) AS null_quantities, max(modified_date) AS newest_modified,
       CASE WHEN newest_modified >= ingest_date - INTERVAL 22 HOUR THEN 'pass'
            WHEN newest_modified >= ingest_date - INTERVAL 46 HOUR THEN 'warn'
            ELSE 'error' END AS freshness
FROM raw_salesorderdetail
GROUP BY 1
