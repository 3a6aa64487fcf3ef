WITH cells AS (
    SELECT 'raw_salesorderheader' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_salesorderheader) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    JOIN (SELECT column_name, column_type FROM (DESCRIBE raw_salesorderheader)) USING (column_name)
    UNION ALL
    SELECT 'raw_salesorderdetail', *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_salesorderdetail) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    JOIN (SELECT column_name, column_type FROM (DESCRIBE raw_salesorderdetail)) USING (column_name)
),
typed AS (
    SELECT *, if(regexp_matches(column_type, 'INT|DECIMAL'), cell, NULL)::DECIMAL(38, 6) AS number,
           if(regexp_matches(column_type, 'DATE|TIMESTAMP'), cell, NULL)::TIMESTAMP AS moment
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, min(number) AS min_number, max(number) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time,
       (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM typed
GROUP BY 1, 2
