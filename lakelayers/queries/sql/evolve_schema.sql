SELECT * FROM raw_customer UNION ALL BY NAME SELECT * FROM raw_customer_batch
