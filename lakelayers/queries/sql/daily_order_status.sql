WITH days AS (
    SELECT unnest(generate_series(min(ingest_date), DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS status_date
    FROM raw_salesorderheader
)
SELECT status_date, order_status, count(*) AS total_orders, coalesce(sum(v.total_due), 0) AS total_due
FROM days
JOIN $salesorderheader_snapshot v
  ON v.valid_from::DATE <= status_date AND status_date < coalesce(v.valid_to::DATE, DATE '9999-12-31')
GROUP BY 1, 2
