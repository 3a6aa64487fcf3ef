-- A version opens where a row is not in the copy before it, and closes where it is not in the copy after it.
WITH copies AS (
    SELECT concat_ws('|', $key) AS entity, * EXCLUDE (row_guid, modified_date) FROM $table
    WHERE list_count([$key]) = len([$key])
    QUALIFY row_number() OVER (PARTITION BY $key, ingest_date ORDER BY modified_date DESC NULLS LAST) = 1
),
runs AS (SELECT ingest_date, lead(ingest_date) OVER (ORDER BY ingest_date) AS next_date FROM $table GROUP BY 1),
carried AS (SELECT copies.* REPLACE (next_date AS ingest_date) FROM copies JOIN runs USING (ingest_date)),
opened AS (SELECT *, ingest_date + INTERVAL 2 HOUR AS run_at FROM (FROM copies EXCEPT FROM carried)),
closed AS (SELECT entity, ingest_date + INTERVAL 2 HOUR AS run_at FROM (FROM carried EXCEPT FROM copies))
SELECT * EXCLUDE (entity, ingest_date, run_at),
       md5(entity || '|' || run_at) AS scd_id,
       run_at AS updated_at,
       run_at AS valid_from,
       (SELECT min(c.run_at) FROM closed c WHERE c.entity = o.entity AND c.run_at > o.run_at) AS valid_to
FROM opened o
