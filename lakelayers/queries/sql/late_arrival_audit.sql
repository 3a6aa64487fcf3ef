WITH compared AS (
    SELECT ingest_date, modified_date,
           (SELECT max(modified_date) FROM raw_salesorderdetail e WHERE e.ingest_date < l.ingest_date)
               AS prior_watermark,
           EXISTS (FROM raw_salesorderdetail e
                   WHERE e.sales_order_detail_id = l.sales_order_detail_id
                     AND e.ingest_date < l.ingest_date AND e.modified_date > l.modified_date) AS stale
    FROM raw_salesorderdetail l
)
SELECT ingest_date, prior_watermark, count(*) AS row_count, count(*) - count(modified_date) AS undated_rows,
       count(*) FILTER (modified_date < prior_watermark) AS late_rows, count(*) FILTER (stale) AS stale_rows
FROM compared
GROUP BY 1, 2
