SELECT 'customer' AS table_name, (SELECT count(*) FROM $backfill_customer) AS rows_before, 11 AS columns_before,
       (SELECT count(*) FROM $silver_customer) AS rows_after, 14 AS columns_after
UNION ALL
SELECT 'product', (SELECT count(*) FROM $backfill_product), 15, (SELECT count(*) FROM $silver_product), 15
UNION ALL
SELECT 'salesorder', (SELECT count(*) FROM $backfill_salesorder), 20, (SELECT count(*) FROM $silver_salesorder), 26
