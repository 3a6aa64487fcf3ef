WITH split AS (
    SELECT file_name, line_text,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') AS well_formed,
           [nullif(if(part[1] = '"', replace(part[2:-2], '""', '"'), part), '')
            FOR part IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM raw_line_csv
    WHERE line_no <> 1 AND line_text <> ''
),
typed AS (
    SELECT *,
           if(regexp_full_match(f[1], '[+-]?\d+'), try_cast(f[1] AS BIGINT), NULL) AS v1,
           if(regexp_full_match(f[2], '[+-]?\d+'), try_cast(f[2] AS BIGINT), NULL) AS v2,
           if(regexp_full_match(f[3], '[+-]?\d+'), try_cast(f[3] AS INT), NULL) AS v3,
           if(regexp_full_match(f[4], '[+-]?\d+'), try_cast(f[4] AS BIGINT), NULL) AS v4,
           if(regexp_full_match(f[5], '[+-]?\d+(\.\d{1,4})?'), try_cast(f[5] AS DECIMAL(19, 4)), NULL) AS v5,
           if(regexp_full_match(f[7], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'), try_cast(f[7] AS TIMESTAMP), NULL)
               AS v7,
           well_formed
           AND list_count(f) = list_count([v1::TEXT, v2::TEXT, v3::TEXT, v4::TEXT, v5::TEXT, f[6], v7::TEXT])
               AS good
    FROM split
)
SELECT file_name, v1 AS sales_order_id, v2 AS sales_order_detail_id, v3 AS order_qty, v4 AS product_id,
       v5 AS unit_price, f[6] AS note, v7 AS modified_date
FROM typed WHERE good
UNION ALL BY NAME
SELECT file_name, line_text AS rejected_line FROM typed WHERE NOT good
