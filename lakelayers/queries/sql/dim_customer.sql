SELECT row_number() OVER (ORDER BY customer_id, address_id) AS customer_sk, customer_id,
       coalesce(first_name, ' ') || ' ' || coalesce(middle_name, ' ') || ' ' || coalesce(last_name, ' ') AS full_name,
       address_id, address_type, address_line1, city, state_province, country_region, postal_code
FROM $customeraddress_snapshot b
JOIN $customer_snapshot c USING (customer_id)
JOIN $address_snapshot a USING (address_id)
WHERE coalesce(a.valid_to, b.valid_to, c.valid_to) IS NULL
