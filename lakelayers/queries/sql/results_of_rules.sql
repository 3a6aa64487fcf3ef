-- Reads a relation named checked: per row of each table, its key, the scope in which that must be unique, and a map
-- from each mandatory column to whether it is null.
WITH results AS (
    SELECT table_name, cell.key AS column_name, 'not_null' AS rule_name, count(*) FILTER (cell.value) AS failures
    FROM (SELECT table_name, unnest(map_entries(nulls)) AS cell FROM checked)
    GROUP BY 1, 2
    UNION ALL
    SELECT table_name, key_name, unnest(['not_null', 'unique']),
           unnest([count(*) FILTER (id IS NULL), count(DISTINCT id) FILTER (copies > 1)])
    FROM (SELECT *, count(*) OVER (PARTITION BY table_name, id, scope) AS copies FROM checked)
    WHERE key_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, if(failures = 0, 'pass', 'fail') AS check_status FROM results
