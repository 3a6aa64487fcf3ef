SELECT 'salesorderheader' AS table_name, count(*) AS n FROM $bronze_salesorderheader
UNION ALL SELECT 'salesorderdetail', count(*) FROM $bronze_salesorderdetail
UNION ALL SELECT 'salesorderheader_snapshot', count(*) FROM $salesorderheader_snapshot
UNION ALL SELECT 'salesorderdetail_snapshot', count(*) FROM $salesorderdetail_snapshot
UNION ALL SELECT 'silver_salesorder', count(*) FROM $silver_salesorder
UNION ALL SELECT 'gold_sales_summary', count(*) FROM $gold_sales_summary
