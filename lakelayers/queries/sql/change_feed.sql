WITH copies AS (
    SELECT * EXCLUDE (row_guid, modified_date, ingest_date), ingest_date AS change_date FROM raw_product
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, ingest_date ORDER BY modified_date DESC NULLS LAST) = 1
),
previous AS (
    SELECT * REPLACE ((SELECT min(ingest_date) FROM raw_product WHERE ingest_date > c.change_date) AS change_date)
    FROM copies c
),
images AS (
    SELECT *, true AS is_new FROM (FROM copies EXCEPT FROM previous)
    UNION ALL
    SELECT *, false FROM (FROM previous EXCEPT FROM copies) WHERE change_date IS NOT NULL
)
SELECT * EXCLUDE (is_new),
       CASE WHEN count(*) OVER (PARTITION BY product_id, change_date) = 2
            THEN if(is_new, 'update_postimage', 'update_preimage')
            ELSE if(is_new, 'insert', 'delete') END AS change_type
FROM images
