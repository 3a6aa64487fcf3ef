SELECT *, if(ingest_date < DATE '2024-12-01', TIMESTAMP '2024-11-30 02:00:00', TIMESTAMP '2025-01-01 02:00:00')
       AS _loaded_at
FROM raw_salesorderdetail
QUALIFY sales_order_detail_id IS NULL OR row_number() OVER (
    PARTITION BY sales_order_detail_id ORDER BY _loaded_at DESC, modified_date DESC NULLS LAST, ingest_date DESC) = 1
