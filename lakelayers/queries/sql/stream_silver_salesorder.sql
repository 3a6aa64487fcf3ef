SELECT * EXCLUDE (_loaded_at) FROM $silver_salesorder
