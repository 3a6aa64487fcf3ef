SELECT DISTINCT customer_id, address_id, address_type, customer_id || '-' || address_id AS composite_key,
       md5(ifnull(customer_id::TEXT, 'NULL') || '|' || ifnull(address_id::TEXT, 'NULL') || '|'
           || ifnull(address_type, 'NULL')) AS surrogate_key
FROM raw_customeraddress
