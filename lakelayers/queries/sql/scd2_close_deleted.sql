WITH last_copy AS (
    SELECT DISTINCT address_id AS kept_id FROM raw_address
    WHERE ingest_date = (SELECT max(ingest_date) FROM raw_address)
)
SELECT v.* REPLACE (coalesce(valid_to, if(kept_id IS NULL, TIMESTAMP '2025-01-01 02:00:00', NULL)) AS valid_to)
FROM $addresses_before_december v
LEFT JOIN last_copy ON kept_id = address_id
