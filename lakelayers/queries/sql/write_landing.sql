SELECT ingest_date, count(*) AS row_count, count(DISTINCT sales_order_detail_id) AS distinct_lines,
       sum(line_total) AS total_amount, max(modified_date) AS newest_modified
FROM raw_salesorderdetail
GROUP BY ingest_date
