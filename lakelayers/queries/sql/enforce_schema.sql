WITH texts AS (
    SELECT record_id, nullif(trim(COLUMNS(* EXCLUDE (record_id, ingest_date)), ' '), '') FROM raw_order_text
),
typed AS (
    SELECT record_id,
           if(regexp_full_match(sales_order_id, '[+-]?[0-9]+'),
              try_cast(sales_order_id AS BIGINT), NULL) AS sales_order_id,
           if(regexp_full_match(revision_number, '[+-]?[0-9]+'),
              try_cast(revision_number AS INT), NULL) AS revision_number,
           if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'),
              try_cast(order_date AS DATE), NULL) AS order_date,
           if(regexp_full_match(order_status, '[+-]?[0-9]+'),
              try_cast(order_status AS TINYINT), NULL) AS order_status,
           if(regexp_full_match(online_order_flag, '(?i)true|false|1|0'),
              try_cast(online_order_flag AS BOOLEAN), NULL) AS online_order_flag,
           if(regexp_full_match(customer_id, '[+-]?[0-9]+'),
              try_cast(customer_id AS BIGINT), NULL) AS customer_id,
           if(regexp_full_match(total_due, '[+-]?\d+(\.\d+)?'),
              try_cast(total_due AS DECIMAL(19, 4)), NULL) AS total_due,
           if(regexp_full_match(modified_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'),
              try_cast(modified_date AS TIMESTAMP), NULL) AS modified_date
    FROM texts
),
judged AS (
    SELECT record_id, concat_ws(',',
        if(t.sales_order_id IS NOT NULL AND v.sales_order_id IS NULL, 'sales_order_id', NULL),
        if(t.revision_number IS NOT NULL AND v.revision_number IS NULL, 'revision_number', NULL),
        if(t.order_date IS NOT NULL AND v.order_date IS NULL, 'order_date', NULL),
        if(t.order_status IS NOT NULL AND v.order_status IS NULL, 'order_status', NULL),
        if(t.online_order_flag IS NOT NULL AND v.online_order_flag IS NULL, 'online_order_flag', NULL),
        if(t.customer_id IS NOT NULL AND v.customer_id IS NULL, 'customer_id', NULL),
        if(t.total_due IS NOT NULL AND v.total_due IS NULL, 'total_due', NULL),
        if(t.modified_date IS NOT NULL AND v.modified_date IS NULL, 'modified_date', NULL)) AS bad_columns
    FROM texts t JOIN typed v USING (record_id)
)
SELECT typed.*, bad_columns = '' AS accepted, bad_columns FROM typed JOIN judged USING (record_id)
