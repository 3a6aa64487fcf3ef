WITH target AS $newest_customer,
batch AS (
    SELECT * EXCLUDE (loyalty_tier, credit_cents) FROM raw_customer_batch
    QUALIFY customer_id IS NULL
         OR row_number() OVER (PARTITION BY customer_id ORDER BY modified_date DESC NULLS LAST, ingest_date DESC) = 1
)
SELECT *, if(customer_id IN (SELECT customer_id FROM target), 'updated', 'inserted') AS merge_action FROM batch
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN batch USING (customer_id)
