SELECT sales_order_detail_id, count(*) AS row_count, count(DISTINCT ingest_date) AS load_count,
       count(DISTINCT (sales_order_id, order_qty, product_id, unit_price, unit_price_discount, line_total))
           AS content_count
FROM raw_salesorderdetail
WHERE sales_order_detail_id IS NOT NULL
GROUP BY 1
HAVING row_count > 1
