-- last_load = 2024-11-30
WITH earlier AS (SELECT * EXCLUDE (_loaded_at) FROM $sales_landed_through),
later AS (SELECT * EXCLUDE (_loaded_at) FROM $silver_salesorder)
SELECT *, if(sales_order_detail_id IN (SELECT sales_order_detail_id FROM earlier), 'update_postimage', 'insert')
       AS change_type
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, if(sales_order_detail_id IN (SELECT sales_order_detail_id FROM later), 'update_preimage', 'delete')
FROM (FROM earlier EXCEPT FROM later)
