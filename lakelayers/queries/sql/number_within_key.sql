SELECT sales_order_id,
       row_number() OVER (PARTITION BY sales_order_id
                          ORDER BY modified_date DESC NULLS LAST, ingest_date DESC,
                                   order_status NULLS FIRST, total_due NULLS FIRST) AS row_num,
       count(*) OVER (PARTITION BY sales_order_id) AS key_rows,
       modified_date, ingest_date, order_status, total_due
FROM raw_salesorderheader
