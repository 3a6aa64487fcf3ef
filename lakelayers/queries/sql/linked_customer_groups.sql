WITH RECURSIVE known AS (SELECT customer_id, email_address FROM $silver_customer),
shares AS (
    SELECT customer_id, 'mail ' || email_address AS token FROM known WHERE email_address <> ''
    UNION ALL
    SELECT customer_id, 'post ' || address_id FROM $customeraddress_snapshot JOIN known USING (customer_id)
    WHERE valid_to IS NULL
),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM shares a JOIN shares b USING (token)),
reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM known
    UNION
    SELECT customer_id, b FROM reach JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
