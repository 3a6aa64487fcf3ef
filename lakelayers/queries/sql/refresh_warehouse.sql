WITH stored(layer, table_name, row_count) AS (
    SELECT 'bronze', table_name, rows_after_second FROM $ingest_tables
    UNION ALL SELECT 'snapshots', 'address_snapshot', count(*) FROM $address_snapshot
    UNION ALL SELECT 'snapshots', 'customer_snapshot', count(*) FROM $customer_snapshot
    UNION ALL SELECT 'snapshots', 'customeraddress_snapshot', count(*) FROM $customeraddress_snapshot
    UNION ALL SELECT 'snapshots', 'product_snapshot', count(*) FROM $product_snapshot
    UNION ALL SELECT 'snapshots', 'productmodel_snapshot', count(*) FROM $productmodel_snapshot
    UNION ALL SELECT 'snapshots', 'salesorderdetail_snapshot', count(*) FROM $salesorderdetail_snapshot
    UNION ALL SELECT 'snapshots', 'salesorderheader_snapshot', count(*) FROM $salesorderheader_snapshot
    UNION ALL SELECT 'silver', 'silver_customer', count(*) FROM $silver_customer
    UNION ALL SELECT 'silver', 'silver_product', count(*) FROM $silver_product
    UNION ALL SELECT 'silver', 'silver_salesorder', count(*) FROM $silver_salesorder
    UNION ALL SELECT 'gold', 'gold_sales_summary', count(*) FROM $gold_sales_summary
    UNION ALL SELECT 'gold', 'gold_customer_lifetime_value', count(*) FROM $gold_customer_lifetime_value
    UNION ALL SELECT 'gold', 'gold_product_performance', count(*) FROM $gold_product_performance
    UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM $dim_customer
    UNION ALL SELECT 'gold', 'dim_product', count(*) FROM $dim_product
    UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM $fact_sales
),
verdicts AS (
    SELECT table_name, (count(*) FILTER (check_status = 'fail'))::INT AS failed_rules
    FROM (FROM $run_silver_checks UNION ALL FROM $run_gold_checks UNION ALL FROM $run_mart_checks)
    GROUP BY table_name
)
SELECT * FROM stored LEFT JOIN verdicts USING (table_name)
