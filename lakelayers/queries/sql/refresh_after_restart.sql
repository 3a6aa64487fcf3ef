WITH earlier AS (
    WITH raw_salesorderheader AS (FROM raw_salesorderheader WHERE ingest_date < DATE '2024-12-01'),
    raw_salesorderdetail AS (FROM raw_salesorderdetail WHERE ingest_date < DATE '2024-12-01')
    FROM $order_table_counts
)
SELECT table_name, earlier.n AS rows_before, later.n AS rows_after
FROM earlier
JOIN $order_table_counts later USING (table_name)
