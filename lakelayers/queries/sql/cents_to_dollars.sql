SELECT customer_id, credit_cents, (credit_cents * 0.01)::DECIMAL(20, 2) AS credit_dollars,
       round(credit_cents * 0.01)::DECIMAL(20, 0) AS whole_dollars
FROM raw_customer_batch
