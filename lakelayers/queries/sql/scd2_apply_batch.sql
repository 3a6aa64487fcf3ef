WITH known AS (SELECT *, NULL::VARCHAR AS loyalty_tier, NULL::BIGINT AS credit_cents FROM $customer_snapshot),
batch AS (
    SELECT * EXCLUDE (row_guid, modified_date, ingest_date) FROM raw_customer_batch
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY modified_date DESC NULLS LAST, ingest_date DESC) = 1
),
changed AS (
    SELECT *, TIMESTAMP '2025-01-02 09:00:00' AS run_at
    FROM (FROM batch
          EXCEPT SELECT * EXCLUDE (scd_id, updated_at, valid_from, valid_to) FROM known WHERE valid_to IS NULL)
)
SELECT known.* REPLACE (coalesce(valid_to, run_at) AS valid_to) FROM known LEFT JOIN changed USING (customer_id)
UNION ALL BY NAME
SELECT * EXCLUDE (run_at), md5(customer_id || '|' || run_at) AS scd_id, run_at AS updated_at, run_at AS valid_from
FROM changed
