-- At each load that brings a key, its state is its newest row so far. A version opens where that state is new.
WITH landed AS (SELECT * FROM $table WHERE $key IS NOT NULL),
states AS (
    SELECT l.* EXCLUDE (row_guid, modified_date, ingest_date),
           run.ingest_date + INTERVAL 2 HOUR AS run_at
    FROM (SELECT DISTINCT $key, ingest_date FROM landed) run
    JOIN landed l ON l.$key = run.$key AND l.ingest_date <= run.ingest_date
    QUALIFY row_number() OVER (
        PARTITION BY l.$key, run.ingest_date ORDER BY l.modified_date DESC NULLS LAST, l.ingest_date DESC) = 1
),
carried AS (SELECT * REPLACE (lead(run_at) OVER (PARTITION BY $key ORDER BY run_at) AS run_at) FROM states)
SELECT * EXCLUDE (run_at),
       md5($key || '|' || run_at) AS scd_id,
       run_at AS updated_at,
       run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY $key ORDER BY run_at) AS valid_to
FROM (FROM states EXCEPT FROM carried)
